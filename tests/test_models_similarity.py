"""Jobs whose result is checked against a brute-force computation or a quality bar."""

import math
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from adtrail.operators import analytics, models, similarity
from adtrail.operators.dedup import dedup_listings
from adtrail.schemas import ARRIVAL_ORDER
from adtrail.sources.tables import read_listing_texts, read_listings


@pytest.fixture(scope="module")
def listings(spark, sf001):
    return read_listings(spark, sf001)


def _earliest_rows(listings, condition=None):
    df = listings.where(F.col("link").isNotNull())
    if condition is not None:
        df = df.where(condition)
    rows = df.collect()
    first = {}
    for r in sorted(rows, key=lambda r: tuple(getattr(r, c) for c in ARRIVAL_ORDER)):
        first.setdefault(r.link, r)
    return first


def _held_out(link):
    return sum(int(c) for c in link if c.isdigit()) % 5 == 0


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return read_listing_texts(spark, sf001)


def _split(texts, condition=None):
    """Earliest sighting per link, for training and held out."""
    df = texts.where(F.col("link").isNotNull())
    first = {}
    for r in sorted((df if condition is None else df.where(condition)).collect(), key=lambda r: (r.seen_at, r.sighting_id)):
        first.setdefault(r.link, r)
    return [r for link, r in first.items() if not _held_out(link)], {link: r for link, r in first.items() if _held_out(link)}


def test_price_prediction_beats_the_category_median(texts):
    train, held = _split(texts, F.col("price") > 0)
    by_cat = defaultdict(list)
    for r in train:
        by_cat[r.sub_category].append(r.price)
    medians = {c: statistics.median(v) for c, v in by_cat.items()}
    overall = statistics.median(r.price for r in train)
    pred = {r.link: r.predicted_price for r in models.price_prediction(texts).collect()}
    assert set(pred) == set(held)
    assert all(p > 0 for p in pred.values())
    err = statistics.median(abs(math.log(pred[k]) - math.log(r.price)) for k, r in held.items())
    base = statistics.median(abs(math.log(medians.get(r.sub_category, overall)) - math.log(r.price)) for r in held.values())
    assert err <= 0.7 * base, (err, base)


def test_category_classifier_beats_the_most_frequent_category(texts):
    train, held = _split(texts)
    majority = Counter(r.sub_category for r in train).most_common(1)[0][0]
    pred = {r.link: r.predicted_sub_category for r in models.category_classifier(texts).collect()}
    assert set(pred) == set(held)
    assert set(pred.values()) <= {r.sub_category for r in train}
    right = sum(pred[k] == r.sub_category for k, r in held.items()) / len(held)
    base = sum(majority == r.sub_category for r in held.values()) / len(held)
    assert right >= 2 * base, (right, base)


def _shingles(text):
    words = [w for w in re.split(r"\s+", text.lower()) if w]
    if len(words) < 3:
        return {" ".join(words)}
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_all_pairs(listings):
    first = _earliest_rows(listings)
    docs = defaultdict(list)
    for link, r in first.items():
        docs[r.sub_category].append((link, _shingles(f"{r.name or ''} {r.description or ''}")))
    truth = {}
    for cat, items in docs.items():
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                (a, sa), (b, sb) = items[i], items[j]
                sim = len(sa & sb) / len(sa | sb)
                if sim >= 0.7:
                    truth[tuple(sorted((a, b)))] = sim
    got = {(r.link_a, r.link_b): r.similarity for r in similarity.near_duplicate_listings(listings).collect()}
    strong = {k for k, v in truth.items() if v >= 0.8}
    assert all(k in truth and abs(truth[k] - v) < 1e-9 for k, v in got.items())
    assert len(strong & set(got)) >= 0.9 * len(strong)


def test_repost_clusters_against_union_find(listings):
    rows = listings.where(F.col("link").isNotNull()).collect()
    parent = {r.link: r.link for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = defaultdict(list)
    for r in rows:
        if r.name is not None and r.postal_code is not None and r.sub_category is not None:
            groups[("n", r.name, r.postal_code, r.sub_category)].append(r.link)
        if r.description is not None and len(r.description) >= 20 and r.postal_code is not None:
            groups[("d", r.description, r.postal_code)].append(r.link)
    for links in groups.values():
        for other in links[1:]:
            ra, rb = find(links[0]), find(other)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for link in parent:
        members[find(link)].append(link)
    expected = {}
    for ls in members.values():
        cid = min(ls)
        for link in ls:
            expected[link] = (cid, len(ls))
    got = {r.link: (r.cluster_id, r.cluster_size) for r in similarity.repost_clusters(listings).collect()}
    assert got == expected


def test_percentiles_within_rank_tolerance(listings):
    d = dedup_listings(listings).where(F.col("price").isNotNull())
    groups = defaultdict(list)
    for r in d.select("crawl_date", "sub_category", "price").collect():
        groups[(r.crawl_date, r.sub_category)].append(r.price)
    got = analytics.category_price_percentiles(listings).collect()
    assert len(got) == len(groups)
    for r in got:
        prices = sorted(groups[(r.crawl_date, r.sub_category)])
        n = len(prices)
        assert r.n_priced == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, p in enumerate(prices) if p == v]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(0.01 * n, 1)


def test_distinct_links_estimate(listings):
    exact = defaultdict(set)
    for r in listings.select("crawl_date", "sub_category", "link").collect():
        exact[(r.crawl_date, r.sub_category)]
        if r.link is not None:
            exact[(r.crawl_date, r.sub_category)].add(r.link)
    got = {(r.crawl_date, r.sub_category): r.approx_links for r in analytics.distinct_links_approx(listings).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        n = len(exact[k])
        assert abs(v - n) <= 1 if n < 100 else abs(v - n) <= 0.05 * n


def test_near_duplicates_find_every_pair_just_above_threshold(spark):
    import random

    # Invented word lists, made up for the test. Each pair differs in one middle word, which
    # changes three of 28 shingles: Jaccard 25/31, just above 0.8. Banded MinHash with 20
    # bands of 5 independent hashes misses such a pair with probability about 1e-5.
    rng = random.Random(7)
    rows = []
    for p in range(40):
        words = [f"w{rng.randrange(100000)}" for _ in range(30)]
        other = list(words)
        other[15] = f"x{p}"
        for side, text in enumerate((words, other)):
            n = len(rows)
            rows.append((f"https://ads.example/s-anzeige/{p}-{side}", text[0], " ".join(text[1:]), "Sub",
                         1, 1, 1, 1, n + 1, None, n + 1))
    df = spark.createDataFrame(
        rows, "link string, name string, description string, sub_category string, crawl_timestamp long, "
              "fetched_at long, lane_ord int, page_no int, card_pos int, landed_at timestamp, id long")
    got = {(r.link_a, r.link_b): r.similarity for r in similarity.near_duplicate_listings(df).collect()}
    want = {(f"https://ads.example/s-anzeige/{p}-0", f"https://ads.example/s-anzeige/{p}-1") for p in range(40)}
    assert set(got) == want
    assert all(abs(v - 25 / 31) < 1e-12 for v in got.values())


@pytest.mark.parametrize("text", ["", "   ", "a", "a b", "a b c", "  A b \n c d  ", "x\ty z z x\ty z",
                                  "\U0001f525x y z", "Bett \U0001f525 Zustand  gut", "a a a a a", "Été ou été à"])
def test_shingles_match_word_runs(spark, text):
    got = spark.createDataFrame([(text,)], "t string").select(similarity.shingles(F.col("t")).alias("s")).first().s
    assert sorted(got) == sorted(_shingles(text))


def test_repost_delay_against_a_walk_over_links(spark):
    import random

    from adtrail import schemas

    # Made-up sightings: three items, each shown under several links at random run times.
    rng, rows, n = random.Random(3), [], 0
    for item in range(3):
        for link in range(rng.randint(1, 5)):
            start = rng.randrange(0, 120) * 86400
            for k in range(rng.randint(1, 3)):
                n += 1
                r = {f: None for f in schemas.LISTINGS.fieldNames()}
                r.update(id=n, link=f"https://ads.example/s-anzeige/{item}-{link}", name=f"Item {item}",
                         price=10 * item, postal_code="10115", timestamp=1_700_000_000 + item, sub_category="S",
                         crawl_timestamp=1_700_000_000 + start + k * 3600)
                rows.append(r)
    df = spark.createDataFrame(rows, schemas.LISTINGS)
    spans = defaultdict(lambda: [None, None])
    for r in rows:
        s = spans[(r["name"], r["link"])]
        s[0] = r["crawl_timestamp"] if s[0] is None else min(s[0], r["crawl_timestamp"])
        s[1] = r["crawl_timestamp"] if s[1] is None else max(s[1], r["crawl_timestamp"])
    delays = []
    for item in {k[0] for k in spans}:
        links = sorted(((v[0], link, v[1]) for (name, link), v in spans.items() if name == item))
        for i in range(1, len(links)):
            delays.append(links[i][0] - max(x[2] for x in links[:i]))
    got = analytics.repost_delay(df, bucket_seconds=20 * 86400).collect()
    if not delays:
        assert got == []
        return
    (r,) = got
    assert (r.n_reposts, r.max_delay) == (len(delays), max(delays))
    assert abs(r.mean_delay - sum(delays) / len(delays)) < 1e-9
    assert r.overlap_share == sum(d <= 0 for d in delays) / len(delays)
