"""What classifiers learn from, and secrets compared with a plain version.

All texts and secrets here are made up for the tests.
"""

import hashlib
import itertools
import random
import re
import time

import numpy as np

from reelstats.llm import line_rules, secret_scan, severity
from reelstats.llm.labelled import labelled_sample


def test_repeated_ids_are_learned_from_once(spark, tmp_path):
    spark.createDataFrame([(k, 1) for k in range(40)] + [(3, 0)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame([(k % 40, f"text {k}") for k in range(4000)] + [(None, "x"), (5, None)], "doc_id long, text string")
    for most in (10, 1000):
        sample = labelled_sample(spark, str(tmp_path), docs, "quality", most).collect()
        assert len(sample) == len({r.doc_id for r in sample}) <= most and sample


def test_a_word_in_few_toxic_texts_gets_a_weight(spark):
    """Seventeen of 600 toxic texts share a word that no harmless text has."""
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice("river stone cloud green bread paper light house") for _ in range(3)) + " and more"
    rows = [(f"{plain()} {'zorgul' if k < 17 else 'blarg'}", 1) for k in range(600)] + [(plain(), 0) for _ in range(5400)] + [(None, None)]
    scale = severity.learn_scale(spark.createDataFrame(rows, "text string, label int"))
    docs = spark.createDataFrame([(1, "You ZORGUL!"), (2, "you blarg"), (3, "you there"), (4, None)], "doc_id long, text string")
    assert {r.doc_id: r.toxic for r in severity.severity_grades(docs, scale).collect()} == {1: True, 2: True, 3: False, 4: False}


def test_expected_labels_against_all_labellings():
    rng = np.random.default_rng(3)
    steps, lengths = rng.normal(size=(2, 2)), [1, 3, 4]
    scores = [rng.normal(size=n) for n in lengths]
    chances, pairs = [], np.zeros((2, 2))
    for own in scores:
        ways = list(itertools.product((0, 1), repeat=len(own)))
        weight = np.exp([own @ np.array(w) + sum(steps[a, b] for a, b in zip(w, w[1:])) for w in ways])
        weight /= weight.sum()
        chances += list(weight @ np.array(ways))
        for share, way in zip(weight, ways):
            for a, b in zip(way, way[1:]):
                pairs[a, b] += share
    text, place = np.repeat(np.arange(3), lengths), np.concatenate([np.arange(n) for n in lengths])
    got = line_rules.expected_labels(np.concatenate(scores), text, place, steps)
    assert np.allclose(got[0], chances) and np.allclose(got[1], pairs)


def test_one_very_long_text_is_fitted_among_short_ones():
    rng = np.random.default_rng(5)
    lengths = np.array([4] * 3000 + [3000])
    poor = np.repeat(np.arange(3001) % 2 == 0, lengths)
    features = np.column_stack([np.ones(len(poor)), poor + rng.normal(0, 0.1, len(poor))])
    chain = line_rules.fit_chain(features, lengths, poor)
    assert (chain.decode(features[:4] @ chain.weights).all(), chain.decode(features[4:8] @ chain.weights).any()) == (True, False)


ASSIGNED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain_base(text):
    """Secrets by form: every match of three patterns that is long enough."""
    found = [(m.start(), 0, m.end()) for m in re.finditer(ASSIGNED, text, re.I | re.A) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def test_forms_against_a_plain_version(spark):
    rng = random.Random(8)
    parts = ["password", "Token", "API_KEY", "apikey", "secret", "\u017fecret", "AKIA", "=", ": ", '"', "'", " ", "\n", "é", "漢", "!", ".", "-"]
    made = lambda: rng.choice(parts) if rng.random() < 0.7 else "".join(rng.choice("0123456789abcdefABCXYZ") for _ in range(rng.randint(1, 40)))
    texts = {k: "".join(made() for _ in range(rng.randint(0, 60))) for k in range(2000)} | {2000: "ab01" * 9, 2001: None}
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in secret_scan.secret_spans(docs).collect()}
    assert len(got) == len(texts)
    for k, text in texts.items():
        want = plain_base(text or "")
        base = ",".join(f"{('assign', 'access', 'hex')[kind]}:{a}:{b}" for a, kind, b in want)
        assert [got[k].n_assign, got[k].n_access, got[k].n_hex] == [sum(w[1] == kind for w in want) for kind in range(3)]
        assert got[k].base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert ",".join(s for s in got[k].spans.split(",") if not s.startswith("novel")) == base


def test_values_are_hidden_to_their_end_and_references_stay():
    mask = secret_scan.MASK
    for text, hidden in {
        'password = "hunter2hunter2!realTail#99"': f'password = "{mask}"',
        "password: p@ssw0rd123longsecret.": f"password: {mask}.",
        "passwd: correct!horse!battery": f"passwd: {mask}",
        "token = 'abcdefgh12345 and then it's": f"token = '{mask} and then it's",
    }.items():
        assert secret_scan.masked(text) == hidden
    for text in (
        "token = get(request.args)", "password = $this->password;", 'password = "${DB_PASSWORD}"', "password=<your-password>",
        'Password: "Please enter your password!"', "secret: [everything](http://x.y)", "token: don't know", "password: ********",
    ):
        assert secret_scan.masked(text) == text


def test_long_texts_full_of_secrets_take_seconds():
    text = "\n".join(f"token=abc{k}defghijk{k}" for k in range(200_000))
    began = time.monotonic()
    assert secret_scan.masked(text).count(secret_scan.MASK) == 200_000
    assert time.monotonic() - began < 60
