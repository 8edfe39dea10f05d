"""Wanted ads and bargains against comparing all titles in Python, on made-up listings."""

import random
import statistics

from adtrail import schemas
from adtrail.operators import matching
from tests.archives import listings_table

WORDS = ["Rad", "rad", "rot", "blau", "alt", "groß", "Suche", "gesucht", "helm", "\xa0"]


def _words(name, ignored=()):
    return set((name or "").lower().split()) - set(ignored)


def test_wanted_ads_find_the_offers_that_satisfy_them(spark):
    draw = random.Random(2)
    rows = [{"id": i, "crawl_timestamp": draw.randint(1, 9), "link": draw.choice([None, *(f"l{n}" for n in range(150))]), "sub_category": draw.choice("XXY"),
             "name": draw.choice([None, "", *[" ".join(draw.choices(WORDS, k=draw.randint(1, 4))) for _ in range(12)]]),
             "price": draw.choice([None, 0, 5, 10, 20]), "offer": draw.random() < 0.7} for i in range(400)]
    last = {}
    for row in sorted(rows, key=lambda r: (r["crawl_timestamp"], r["id"])):
        last[row["link"]] = row
    last.pop(None)
    expected = []
    for link, ad in last.items():
        if ad["offer"]:
            continue
        words = _words(ad["name"], ("suche", "suchen", "gesucht"))
        fits = [(o["price"], other) for other, o in last.items() if o["offer"] and o["sub_category"] == ad["sub_category"] and words
                and words <= _words(o["name"]) and (None in (o["price"], ad["price"]) or o["price"] <= ad["price"])]
        price, best = min((f for f in fits if f[0] is not None), default=(None, None))
        expected.append((link, len(fits), best, price))
    found = [tuple(r) for r in matching.wanted_ad_matches(listings_table(spark, rows)).collect()]
    assert sorted(found) == sorted(expected)
    assert any(n for _, n, _, _ in expected)


def test_bargains_cost_half_of_comparable_listings(spark):
    draw = random.Random(6)
    rows = []
    for i in range(500):
        name = draw.choice([None, " ", *[" ".join(draw.choices(WORDS, k=draw.randint(1, 5))) for _ in range(20)]])
        rows.append({"sighting_id": i, "link": draw.choice([None, *(f"l{n}" for n in range(250))]), "name": name, "price": draw.choice([None, 0, *range(1, 40)]),
                     "tags": draw.choice([[], [], ["versand"], ["gesuch"]]), "sub_category": draw.choice("XXY"), "seen_at": draw.randint(1, 5)})
    last = {}
    for row in sorted(rows, key=lambda r: (r["seen_at"], r["sighting_id"])):
        last[row["link"]] = row
    last.pop(None)
    kept = {k: (r["sub_category"], r["price"], _words(r["name"])) for k, r in last.items() if r["price"] and "gesuch" not in r["tags"]}
    expected = []
    for link, (sub, price, words) in kept.items():
        others = [p for k, (s, p, w) in kept.items() if k != link and s == sub and words and w and 2 * len(words & w) >= len(words | w)]
        if len(others) >= 5 and price <= 0.5 * statistics.median(others):
            expected.append((link, sub, price, len(others), float(statistics.median(others))))
    texts = spark.createDataFrame([tuple(r.get(f.name) for f in schemas.LISTING_TEXTS) for r in rows], schemas.LISTING_TEXTS)
    found = [tuple(r) for r in matching.bargain_listings(texts).collect()]
    assert sorted(found) == sorted(expected)
    assert len(expected) > 10


def test_comparable_titles_are_found_once(spark):
    # Made-up titles: the first two share two of four words, the third shares one of five with each.
    titles = [(1, "Bikes", ["blue", "bike", "old"]), (2, "Bikes", ["bike", "new", "blue"]), (3, "Bikes", ["red", "old", "new"]), (4, "Cars", ["blue", "bike", "old"])]
    pairs = matching._comparable_titles(spark.createDataFrame(titles, "title long, sub_category string, words array<string>"))
    assert sorted(map(tuple, pairs.collect())) == [(1, 1), (1, 2), (2, 1), (2, 2), (3, 3), (4, 4)]
