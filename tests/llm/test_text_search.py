"""Spelling variants, ranked search and passage matches against plain-Python versions.

All texts here are made up for the tests.
"""

import collections
import hashlib
import math
import random
import re

import numpy as np
import pytest

from reelstats.llm import item_blocks, phrase_index, ranked_search, spelling_variants

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, word long, shard string, item_id string, n long, score double"
ITEMS = "item_id long, text string, doc_id string, rank int"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def prose(rng, n, words):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Documents and items with nulls, empty, blank, short, repeated and very long texts, and ties."""
    rng = random.Random(4)
    words = ["".join(rng.choice("abcdeéÉ漢1") for _ in range(rng.randint(1, 3))) for _ in range(150)]
    texts = [None, "", " .\n", "one", "One!", *(prose(rng, rng.randint(5, 120), words) for _ in range(300)), prose(rng, 40_000, words)]
    items = [None, "", "one", *(" ".join(t.split()[3:20]) for t in texts[10:24]), prose(rng, 30, words), "never seen words in any text"]
    shuffled = texts[30].split()[:10][::-1]
    docs = [*enumerate(texts), (900, "x, y. " + texts[12].upper() + " z"), (901, texts[12]), (901, texts[12]), (None, texts[13]), (902, " ".join(shuffled))]
    asked = [*enumerate(items), (None, items[4]), (3, items[5]), (3, items[5]), (70, " ".join(texts[30].split()[:10]))]
    return docs, asked


@pytest.fixture(scope="module")
def tables(spark, rows):
    docs, items = rows
    return (
        spark.createDataFrame([(*d, 1, "x", "y", 2, 0.5) for d in docs], DOCS).repartition(3),
        spark.createDataFrame([(*i, "x", 1) for i in items], ITEMS),
    )


def test_passages_like_a_scan_of_all_windows(spark, rows, tables):
    sought = collections.defaultdict(set)
    for item_id, text in rows[1]:
        own = terms(text)
        for i in range(max(1, len(own) - 9)) if own else ():
            sought[tuple(own[i : i + 10])].add("" if item_id is None else str(item_id))
    want = []
    for doc_id, text in rows[0]:
        own, hit, items = terms(text), set(), set()
        for size in {len(p) for p in sought}:
            for i in range(len(own) - size + 1):
                if found := sought.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        want.append((doc_id, len(own), len(hit), len(items), digest, bool(hit)))
    got = phrase_index.contamination(*tables).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted(want, key=str)
    turned = next(r for r in got if r.doc_id == 902)
    assert turned.n_similar >= 1 and turned.n_hit < 10


def test_beginnings_of_a_passage():
    lists = [(1, np.array([5, 40])), (0, np.array([4, 30])), (2, np.array([6, 43]))]
    exact, near = phrase_index.beginnings(lists)
    assert (exact.tolist(), near.tolist()) == ([4], [5, 40])
    assert [x.tolist() for x in phrase_index.beginnings([(0, np.array([3])), (1, np.array([90]))])] == [[], []]


def test_best_documents_like_scores_of_all_pairs(spark, rows, tables):
    docs = [(i, collections.Counter(terms(t))) for i, t in rows[0] if terms(t)]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    holders = collections.Counter(t for _, c in docs for t in c)
    asked = collections.defaultdict(set)
    for item_id, text in rows[1]:
        asked[item_id].update(terms(text))
    want = []
    for item_id, own in asked.items():
        found = []
        for doc_id, c in docs:
            m = 10 + 90 * sum(c.values()) * n // total
            weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c)
            if score:
                found.append((-score, doc_id is None, doc_id))
        want += [(item_id, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(found)[:10])]
    assert sorted(map(tuple, ranked_search.best_documents(*tables).collect()), key=str) == sorted(want, key=str)


def test_a_tree_finds_the_same_as_all_scores():
    rng = np.random.default_rng(2)
    held = rng.random((3000, 40)) < np.linspace(0.9, 0.01, 40)
    doc, term = np.nonzero(held)
    times, measure = rng.integers(1, 5, len(doc)), rng.integers(10, 300, 3000)
    tree = ranked_search.Tree(doc, term, times, measure, 40)
    assert len(tree.nodes) > 10
    gains = np.zeros((3000, 40), np.int64)
    gains[doc, term] = ranked_search.gain(times, measure[doc])
    for asked in ([0, 5, 39], [38], [1, 2, 3, 30, 35]):
        weights = np.zeros(40, np.int64)
        weights[asked] = rng.integers(1, 9000, len(asked))
        best = []
        tree.search(np.array(asked), weights, best, np.arange(3000))
        scores = gains @ weights
        assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores) if s), reverse=True)[:10]


def test_empty_tables(spark, tables):
    docs, items = tables
    none = docs.where("false"), items.where("false")
    assert phrase_index.contamination(none[0], items).count() == 0
    assert {r.n_hit for r in phrase_index.contamination(docs, none[1]).collect()} == {0}
    assert ranked_search.best_documents(none[0], items).count() == 0
    assert ranked_search.best_documents(docs, none[1]).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.letter_runs(none[0])).count() == 0


def test_items_come_in_blocks_that_keep_ids_together(spark, tables):
    blocks = list(item_blocks.item_blocks(tables[1], 100))
    assert len(blocks) > 3
    assert len({i for b in blocks for i in b}) == sum(len(b) for b in blocks)
    assert sum(len(own) for b in blocks for own in b.values()) == tables[1].where("text IS NOT NULL").select("item_id", "text").distinct().count()


def one_apart(a, b):
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[k + 1 :] == (b[k + 1 :] if len(a) == len(b) else b[k:])


@pytest.mark.parametrize("most", [20_000, 7])
def test_spelling_variants_like_all_pairs(spark, monkeypatch, most):
    """Also with subtrees so small that words travel through all levels and meet in parts."""
    monkeypatch.setattr(spelling_variants, "SUBTREE", most)
    monkeypatch.setattr(spelling_variants, "VISITORS", 5 * most)
    rng = random.Random(8)
    base = ["".join(rng.choice("abcéÉ÷") for _ in range(rng.randint(7, 9))) for _ in range(60)] + ["a" * 300, "a" * 301, "a" * 303]
    base += [w[:k] + c + w[k + d :] for w in base[:40] for k, c, d in [(rng.randint(0, 6), rng.choice(["", "b", "ab"]), rng.randint(0, 1))]]
    runs = [w for w in base for _ in range(rng.choice([1, 2, 3, 25, 40, 400]))] + [None, "short", "short"]
    words = {w: n for w, n in collections.Counter(runs).items() if w and n >= 2 and len(w) >= 7}
    near = {w: [x for x in words if one_apart(w, x)] for w in words}
    form = {}
    for w, own in near.items():
        best = min(own, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best
    want = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        want.add((w, form.get(w), root, n, len(near[w]), words.get(form.get(w))))
    got = spelling_variants.spelling_variants(spark.createDataFrame([(r, "x") for r in runs], "run string, word string"))
    assert {tuple(r) for r in got.collect()} == want
    assert len(form) > 5


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Straßenbahn2 ÉCOLEabc short 漢longwords漢"), (None, None)], "doc_id long, text string")
    assert [r.run for r in spelling_variants.letter_runs(docs).collect()] == ["straßenbahn", "Écoleabc", "longwords"]
