"""Licence scan by sentence rules, in Spark's own functions.

A text is lower-cased, cut into sentences and each sentence reduced to its words.
One map holds the sentences that licences and their usual headers are made of, each
with an identifier, and every sentence of a text is looked up in it.  Notices that
put a work under a licence by its name have identifiers too, however they are worded;
a notice that is negated or speaks of the past has none.  The identifiers of a text,
in order, are matched against rules: a rule is a sequence of identifiers that must
follow each other with no other known sentence between.  A longer rule wins over one
that it contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import documents, texts_of

#: The GNU licences: short name, full name, and versions with the dates in their titles.
GNU = (
    ("LGPL", "lesser general public license", {"2.1": "february 1999", "3": "29 june 2007"}),
    ("AGPL", "affero general public license", {"3": "19 november 2007"}),
    ("GPL", "general public license", {"2": "june 1991", "3": "29 june 2007"}),
)
#: Sentences by identifier, as words in lower case, cut where ``_SENTENCE_END`` cuts the published texts.
SENTENCES = {
    "mit-grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions"
    ),
    "mit-condition": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the software"
    ),
    "as-is": (
        "the software is provided as is without warranty of any kind express or implied including but not limited to the "
        "warranties of merchantability fitness for a particular purpose and noninfringement"
    ),
    "isc-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "isc-grant-older": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd-grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": (
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer"
    ),
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
        "disclaimer in the documentation and or other materials provided with the distribution"
    ),
    "bsd-advertising": (
        "all advertising materials mentioning features or use of this software must display the following acknowledgement"
    ),
    # The names before it differ from text to text.
    "bsd-endorsement": (
        "be used to endorse or promote products derived from this software without specific prior written permission"
    ),
    "apache-title": "apache license version 2.0 january 2004 http www apache org licenses",
    "mpl-title": "mozilla public license version 2.0",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "gpl2-terms": (
        "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published "
        "by the free software foundation"
    ),
    "version-2": "version 2 of the license",
    **{
        f"{short}-terms": (
            f"you can redistribute it and or modify it under the terms of the gnu {name} as published by the free software "
            "foundation"
        )
        for short, name, _ in GNU
    },
    **{f"{v}-or-later": f"either version {v} of the license or at your option any later version" for v in ("2", "2.1", "3")},
    **{f"{short}-{v}-title": f"gnu {name} version {v} {date}" for short, name, dated in GNU for v, date in dated.items()},
}
#: A known sentence also begins inside another one where its first words stand, as text without marks may run into it.
_OPENINGS = "|".join(
    sorted({" ".join(words.split()[:9]).replace(".", r"\.") for words in SENTENCES.values() if len(words.split()) > 5})
)


def _gnu_names() -> dict[str, str]:
    """Names of the GNU licences: those of later versions too, those of one version, those without a version."""
    names = {}
    for short, name, versions in GNU:
        own = rf"(?:gnu )?(?:{name.replace('license', 'licen[cs]e').replace('lesser', '(?:lesser|library)')}|{short.lower()})"
        own = rf"{own}(?: {short.lower()})?"
        for version in versions:
            spdx = version if "." in version else f"{version}.0"
            number = version.replace(".", r"\.") + ("" if "." in version else r"(?:\.0)?")
            exact = rf"(?:{own} ?(?:version |v ?)?{number}|version {number} of the {own})"
            names[f"{short}-{spdx}-or-later"] = rf"{exact} or (?:at your option )?(?:any )?(?:later|newer)(?: version)?"
            names[f"{short}-{spdx}"] = rf"{exact}(?: only)?"
        names[short] = own
    return names


_CC_BY = "(?:cc by|creative commons attribution)"
#: Licences by the names that notices give them: patterns over words in lower case, the more exact ones first.
NAMES = {
    **_gnu_names(),
    "MIT": "(?:mit|expat)",
    "Apache-2.0": r"apache(?: software)?(?: licen[cs]e)? (?:version |v ?)?2(?:\.0)?",
    "MPL-2.0": r"(?:mozilla public licen[cs]e|mpl)(?: mpl)? ?(?:version |v ?)?2(?:\.0)?",
    "ISC": "isc",
    "Unlicense": "unlicen[cs]e",
    "BSD-2-Clause": "(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "CC-BY-NC-4.0": rf"{_CC_BY} (?:nc|non ?commercial) (?:international )?4\.0",
    "CC-BY-SA-4.0": rf"{_CC_BY} (?:sa|share ?alike) (?:international )?4\.0",
    "CC-BY-4.0": rf"{_CC_BY} (?:international )?4\.0",
    "CC0-1.0": r"(?:cc0|creative commons zero)(?: (?:version |v ?)?1\.0)?",
}
#: Words before a notice that make it say the opposite, or speak of the past.
_UNLESS = r"(?<!(?:not|n t|cannot|never|longer|formerly|previously|once) (?:be |been |yet |currently |)?)"
#: A notice and the licences it names, each written as ``@`` and its identifier.
_NOTICE = (
    rf"(?<!\S)(?:{_UNLESS}(?:licensed|released|distributed|published|provided|available|dedicated)(?: \S+){{0,4}}? under|"
    r"licen[cs]e(?: identifier)?)"
    r"((?: (?:the|an?|terms|conditions|of|either|both|and|or|licen[cs]e|international|@\S+)(?!\S)){1,20})"
)
#: Each rule's licence and the identifiers that must follow each other; a notice is a rule by itself.
RULES = (
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-grant-older",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement")),
    ("Apache-2.0", ("apache-title",)),
    ("MPL-2.0", ("mpl-title",)),
    ("MPL-2.0", ("mpl-header",)),
    ("Unlicense", ("unlicense",)),
    ("GPL-2.0", ("gpl2-terms",)),
    ("GPL-2.0", ("GPL-terms", "version-2")),
    ("GPL-2.0-or-later", ("GPL-terms", "2-or-later")),
    ("GPL-3.0-or-later", ("GPL-terms", "3-or-later")),
    ("LGPL-2.1-or-later", ("LGPL-terms", "2.1-or-later")),
    ("LGPL-3.0-or-later", ("LGPL-terms", "3-or-later")),
    ("AGPL-3.0-or-later", ("AGPL-terms", "3-or-later")),
    ("GPL-2.0", ("GPL-2-title",)),
    ("GPL-3.0", ("GPL-3-title",)),
    ("LGPL-2.1", ("LGPL-2.1-title",)),
    ("LGPL-3.0", ("LGPL-3-title",)),
    ("AGPL-3.0", ("AGPL-3-title",)),
    *((licence, (f"{licence}-notice",)) for licence in NAMES),
)
#: A sentence ends at a mark before white space or at a line without letters and digits; other line ends may lie inside it.
#: The colon in "License: MIT" ends none.
_SENTENCE_END = r"[.!?;](?=\s|$)|(?<!licen[cs]e|identifier):(?=\s|$)|\n[^\p{L}\p{N}\n]*\n"


def _words(sentence: Column) -> Column:
    """The words of a sentence with single spaces between them."""
    # A point between digits belongs to a version number, a plus behind it to later ones.
    later = F.regexp_replace(sentence, r"(?<=\d)\+", " or later")
    return F.trim(F.regexp_replace(F.regexp_replace(later, r"\.(?!\d)|(?<!\d)\.", " "), r"[^\p{L}\p{N}.]+", " "))


def _noticed(words: Column) -> Column:
    """Identifiers of the licences that a sentence names in notices."""
    named = words
    for licence, name in NAMES.items():
        named = F.regexp_replace(named, rf"(?<!\S){name}(?!\S)", f"@{licence}")
    listed = F.array_join(F.regexp_extract_all(named, F.lit(_NOTICE), 1), "")
    notices = F.transform(F.regexp_extract_all(listed, F.lit(r"@(\S+)"), 1), lambda n: F.concat(n, F.lit("-notice")))
    return F.when(words.rlike(r" under |licen[cs]e "), notices).otherwise(F.array().cast("array<string>"))


def _sentence_ids(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    telling = r"licen|copyright|permi|redistribut|warrant|public\s+domain|unencumbered|version|advertis|endorse|\sunder\s"
    sentences = F.transform(F.filter(F.split(F.lower(text), _SENTENCE_END), lambda s: s.rlike(telling)), _words)
    sentences = F.flatten(F.transform(sentences, lambda s: F.split(s, rf" (?=(?:{_OPENINGS})(?!\S))")))
    ids = F.create_map(*(F.lit(x) for id_, words in SENTENCES.items() for x in (words, id_)))
    known = lambda s: F.concat(F.array_compact(F.array(F.try_element_at(ids, s))), _noticed(s))
    return F.flatten(F.transform(sentences, known))


def _matched(ids: Column) -> Column:
    """Licences of the rules found in a sequence; longer rules are looked for first and use up their sentences."""
    rest, found = F.concat(F.lit("|"), F.array_join(ids, "||"), F.lit("|")), []
    for licence, rule in sorted(RULES, key=lambda r: -len(r[1])):
        sequence = "".join(f"|{id_}|" for id_ in rule)
        found.append(F.when(F.contains(rest, F.lit(sequence)), F.lit(licence)))
        if len(rule) > 1:
            rest = F.replace(rest, F.lit(sequence), F.lit("||"))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*found))))


def licence_matches(docs: DataFrame) -> DataFrame:
    """Find licences in the texts of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``sentence_ids`` (known
    sentences in order, repeated ones too), ``licences`` (in alphabetical order)
    and ``licensed``.  A null or empty text has none.  Further columns are
    ignored; an empty table gives an empty result.
    """
    found = texts_of(docs).select("doc_id", _sentence_ids(F.col("text")).alias("sentence_ids"))
    found = found.withColumn("licences", _matched(F.col("sentence_ids")))
    return found.withColumn("licensed", F.size("licences") > 0)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's licence sentences and the licences they make up."""
    return licence_matches(documents(spark, root))
