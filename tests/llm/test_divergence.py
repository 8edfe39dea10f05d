"""Differences between sources against plain Python. All texts are made up."""

import collections
import itertools
import random
import re

import pytest

from adtrail.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _brute_force(docs, least_docs, top):
    counts, held, groups = collections.Counter(), collections.Counter(), set()
    for text, lang, source in ((t or "", a or "", s or "") for _, t, a, s in docs):
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text))
        groups.add((lang, source))
        counts.update((lang, source, t) for t in terms)
        held.update((lang, t) for t in set(terms))
    rows = []
    for lang in {g[0] for g in groups}:
        kept = [t for (own, t), n in held.items() if own == lang and n >= least_docs]
        sources = sorted((s for own, s in groups if own == lang), key=str.encode)

        def shares(names):
            n = {t: sum(counts[lang, s, t] for s in names) for t in kept}
            total = sum(n.values())
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, own = shares(sources), {s: shares([s]) for s in sources}
        for s in sources:
            pairs = [(-sum(abs(own[s][t] - own[o][t]) for t in kept), o.encode(), o) for o in sources if o != s]
            terms = [(whole[t] - own[s][t], t.encode(), t) for t in kept if counts[lang, s, t] and own[s][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(5)
    words = ["".join(draw.choices("abcXé漢1- ", k=draw.randint(1, 4))) for _ in range(60)]
    rows = [(i, " ".join(draw.choices(words[i % 7:], k=draw.randint(0, 30))), draw.choice(["en", "de"]), f"s{draw.randint(0, 8)}") for i in range(400)]
    odd = [(400, None, "en", "s1"), (401, "", "en", "silent"), (402, "ab", None, None), (403, "ab", "", "s1"), (404, "a " * 50_000, "de", "s2"),
           (405, "rare", "fr", "s1"), (406, None, "fr", "s2"), (407, "12 34", "fr", "é")]
    return rows + odd + rows[:5]


@pytest.mark.parametrize("cells", [{}, {"cell_sources": 3, "cell_terms": 7}])
def test_equals_counting_in_python(spark, docs, cells):
    table = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, lang string, source string, term int").repartition(5)
    found = divergence.audit(table, least_docs=4, top_terms=6, **cells)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    rows = sorted(map(tuple, found.collect()))
    assert rows == _brute_force(docs, 4, 6)
    assert ("fr", "s1", "pair", "s2", 0, 1) in rows


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_one_source_has_no_pairs(spark):
    one = spark.createDataFrame([("a b", "en", "s")] * 40, "text string, lang string, source string")
    assert {r.part for r in divergence.audit(one).collect()} <= {"term"}


def test_all_pairs_in_both_directions(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    found = {(r.lang, r.source, r.item): r.value for r in divergence.audit(table, least_docs=4).where("part = 'pair'").collect()}
    groups = {(a or "", s or "") for _, _, a, s in docs}
    assert found.keys() == {(a, s, t) for (a, s), (b, t) in itertools.permutations(groups, 2) if a == b}
    assert all(value == found[lang, other, own] for (lang, own, other), value in found.items())
