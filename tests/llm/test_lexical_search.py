"""Ranked search against scoring every document in plain Python. All texts are made up."""

import math
import random
import re

import numpy as np
import pytest

from adtrail.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _brute_force(docs, queries, k):
    terms = [(i, _terms(t)) for i, t in docs]
    n_docs, total = sum(bool(t) for _, t in terms), sum(len(t) for _, t in terms)
    rows = []
    for item, text in queries.items():
        scores = []
        for doc_id, own in terms:
            m = 10 + 90 * len(own) * n_docs // max(total, 1)
            score = 0
            for term in set(_terms(text)):
                holding = sum(term in t for _, t in terms)
                if tf := own.count(term):
                    score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1))) * (10**9 * tf // (1000 * tf + 8 * m))
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


WORDS = ["the", "The", "a1", "x", "é", "漢字", "fox", "hen-house", "zebra", "rare", "İ", "\x00", "42"]


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(3)
    texts = [" ".join(draw.choices(WORDS, range(len(WORDS), 0, -1), k=draw.randint(0, 40))) for _ in range(300)]
    return [*enumerate(texts), (300, None), (301, ""), (302, texts[5]), (303, texts[5]), (303, texts[5]), (304, "the " * 30_000 + "rare"), (None, texts[7])]


QUERIES = {1: "The fox, the RARE zebra 42", 2: None, 3: "...", 4: "unknown", 5: "é 漢字 hen", 6: "the", 7: " ".join(WORDS)}


@pytest.mark.parametrize("first_read", [1, 128])
def test_equals_scoring_every_document(spark, docs, monkeypatch, first_read):
    monkeypatch.setattr(lexical_search, "FIRST_READ", first_read)
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(4)
    queries = spark.createDataFrame([*QUERIES.items(), (1, "fox"), (None, "fox")], "item_id long, text string")
    found = lexical_search.search(table, queries, k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, QUERIES, 7)


def test_many_queries_take_several_passes(spark, docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 40)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = lexical_search.search(table, spark.createDataFrame([*QUERIES.items()], "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, QUERIES, 3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "fox")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "fox")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), queries).count() == 0
    assert lexical_search.search(docs, queries.limit(0)).count() == 0
    assert lexical_search.search(docs, queries).count() == 1


def test_bounds_leave_out_what_cannot_be_among_the_best():
    draw = np.random.default_rng(1)
    for _ in range(50):
        n, k = int(draw.integers(1, 2000)), int(draw.integers(1, 12))
        total, lists = np.zeros(n, np.int64), []
        for _ in range(int(draw.integers(1, 9))):
            docs = draw.permutation(n)[:draw.integers(1, n + 1)]
            impacts = np.sort(draw.integers(1, 50, len(docs)))[::-1]
            total[docs] += impacts
            lists.append((docs, impacts))
        ids = draw.permutation(n) * 3
        expected = sorted((-s, i) for s, i in zip(total.tolist(), ids.tolist()) if s > 0)[:k]
        assert lexical_search.best_of(lists, ids, k) == [(-s, i) for s, i in expected]
