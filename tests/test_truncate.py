"""Stop rules on one lane of three pages fetched 10, 20 and 30 seconds into the run."""

import pytest

from adtrail.operators.truncate import cut_lane_rows, truncate_lanes

T = 1_700_000_000
AGES = [[None, 60, 900], [901, 120, 1000], [1100, 1200, 1300]]


def _rows(spark, empty_page=None):
    rows = []
    for p, ages in enumerate(AGES, start=1):
        if p == empty_page:
            rows.append((T, "L", p, T + 10 * p, 0, None, None))
            continue
        for c, age in enumerate(ages, start=1):
            rows.append((T, "L", p, T + 10 * p, 3, c, None if age is None else T - age))
    return spark.createDataFrame(
        rows, "crawl_timestamp long, lane_url string, page_no int, fetched_at long, n_cards int, "
              "card_pos int, posted_ts long")


def _runs(spark, **limits):
    cols = {"max_pages": None, "max_articles": None, "max_age": None, "max_runtime": None} | limits
    return spark.createDataFrame(
        [(T, cols["max_pages"], cols["max_articles"], cols["max_age"], cols["max_runtime"])],
        "start_timestamp long, max_pages int, max_articles int, max_age long, max_runtime long")


@pytest.mark.parametrize("limits,listings,pages,reason,empty", [
    ({}, 9, 3, None, None),
    ({"max_age": 900}, 4, 2, "timestamp", None),
    ({"max_articles": 5}, 5, 2, "articles", None),
    ({"max_age": 900, "max_articles": 4}, 4, 2, "timestamp", None),
    ({"max_articles": 0}, 1, 1, "articles", None),
    ({"max_pages": 2}, 6, 2, "pages", None),
    ({"max_pages": 3}, 9, 3, "pages", None),
    ({"max_pages": 1, "max_articles": 3}, 3, 1, "articles", None),
    ({"max_runtime": 10}, 6, 2, "runtime", None),
    ({"max_pages": 2, "max_runtime": 10}, 6, 2, "pages", None),
    ({"max_pages": 2}, 3, 2, "blocked", 2),
])
def test_stop_rules(spark, limits, listings, pages, reason, empty):
    kept = cut_lane_rows(_rows(spark, empty), _runs(spark, **limits)).collect()
    cards = [r for r in kept if r.card_pos is not None]
    assert len(cards) == listings
    assert len({r.page_no for r in kept}) == pages
    assert {r.abortion_reason for r in kept} == {reason}


def test_kept_rows_are_a_prefix(spark):
    kept = cut_lane_rows(_rows(spark), _runs(spark, max_articles=5)).collect()
    order = sorted((r.page_no, r.card_pos) for r in kept)
    assert order == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)]


def _lane_pages(spark, cards_by_lane):
    """Result pages of one run: per lane, pages of raw cards given as (name, price text,
    location, top ad). The cards are made up for the test."""
    rows = []
    for lane_ord, (lane, pages) in enumerate(cards_by_lane.items(), start=1):
        for p, cards in enumerate(pages, start=1):
            raw = [(c, name, "Heute, 10:00", price, loc, top) for c, (name, price, loc, top) in enumerate(cards, start=1)]
            rows.append((T, lane, lane_ord, "Sub", p, T + 10 * p + lane_ord, len(cards), p, raw))
    return spark.createDataFrame(
        rows, "crawl_timestamp long, lane_url string, lane_ord int, sub_category string, page_no int, "
              "fetched_at long, n_cards int, fetch_id long, "
              "cards array<struct<card_pos:int, name:string, posted_text:string, price_text:string, "
              "location_text:string, top_ad:boolean>>")


def test_duplicates_rule_is_off_by_default(spark):
    same = ("Rad", "10 €", "10115 Berlin", False)
    pages = _lane_pages(spark, {"A": [[same, same, same]]})
    kept = truncate_lanes(pages, _runs(spark)).collect()
    assert len(kept) == 3 and {r.abortion_reason for r in kept} == {None}


def test_duplicates_rule_stops_after_limit_is_exceeded(spark):
    same = ("Rad", "10 €", "10115 Berlin", False)
    other = ("Tisch", "5 €", "10115 Berlin", False)
    pages = _lane_pages(spark, {"A": [[same, other, same, same, other, same]]})
    kept = truncate_lanes(pages, _runs(spark), max_duplicates=2).collect()
    # Repeats so far: card 3 is the first, card 4 the second, card 5 the third (> 2).
    assert sorted(r.card_pos for r in kept) == [1, 2, 3, 4, 5]
    assert {r.abortion_reason for r in kept} == {"duplicates"}


def test_duplicates_rule_ignores_copies_of_top_ads_and_other_keys(spark):
    top = ("Rad", "10 €", "10115 Berlin", True)
    regular = ("Rad", "10 €", "10115 Berlin", False)
    elsewhere = ("Rad", "10 €", "80331 München", False)
    pages = _lane_pages(spark, {"A": [[top, regular, elsewhere]], "B": [[regular, regular]]})
    kept = truncate_lanes(pages, _runs(spark), max_duplicates=0).collect()
    by_lane = {}
    for r in kept:
        by_lane.setdefault(r.lane_url, []).append(r)
    # Lane A comes first: its top ad is no original, its regular card is, and the card with
    # another postal code is a different key; so no card of lane A repeats one.
    assert sorted(r.card_pos for r in by_lane["A"]) == [1, 2, 3]
    assert {r.abortion_reason for r in by_lane["A"]} == {None}
    # Both cards of lane B repeat lane A's regular card; the first already exceeds 0.
    assert [r.card_pos for r in by_lane["B"]] == [1]
    assert {r.abortion_reason for r in by_lane["B"]} == {"duplicates"}


def _cut_by_walking(lanes, limits):
    """Brute force: walk each lane page by page and card by card as a crawler would, and
    stop at the first rule met, keeping the row that met it."""
    kept = {}
    for lane, pages in lanes.items():
        reason, cards_so_far, out = None, 0, []
        for page_no, (fetched_at, ages) in enumerate(pages, start=1):
            rows = [(c, age) for c, age in enumerate(ages, start=1)] or [(None, None)]
            for i, (card_pos, age) in enumerate(rows):
                out.append((page_no, card_pos))
                if card_pos is not None:
                    cards_so_far += 1
                    posted = None if age is None else T - age
                    if limits["max_age"] is not None and posted not in (None, 0) and T - posted > limits["max_age"]:
                        reason = "timestamp"
                    elif limits["max_articles"] is not None and cards_so_far >= limits["max_articles"]:
                        reason = "articles"
                if reason is None and i == len(rows) - 1:
                    if card_pos is None:
                        reason = "blocked"
                    elif limits["max_pages"] is not None and page_no >= limits["max_pages"]:
                        reason = "pages"
                    elif limits["max_runtime"] is not None and fetched_at - T > limits["max_runtime"]:
                        reason = "runtime"
                if reason is not None:
                    break
            if reason is not None:
                break
        kept[lane] = (reason, out)
    return kept


@pytest.mark.parametrize("seed", range(8))
def test_stop_rules_match_a_sequential_walk_on_random_lanes(spark, seed):
    import random

    rng = random.Random(seed)
    limits = {"max_pages": rng.choice([None, 1, 2, 4]), "max_articles": rng.choice([None, 1, 5, 12]),
              "max_age": rng.choice([None, 300, 3000]), "max_runtime": rng.choice([None, 20, 60])}
    lanes, rows = {}, []
    for lane in ("A", "B", "C", "D"):
        pages = []
        for p in range(1, rng.randint(1, 5) + 1):
            n = 0 if rng.random() < 0.15 else rng.randint(1, 4)
            ages = [rng.choice([None, 0, rng.randint(1, 4000)]) for _ in range(n)]
            # An age of 0 stands for a posted time of 0 (epoch), which never triggers the age rule.
            ages = [T if a == 0 else a for a in ages]
            pages.append((T + 10 * p, ages))
            if not ages:
                rows.append((T, lane, p, T + 10 * p, 0, None, None))
            for c, age in enumerate(ages, start=1):
                rows.append((T, lane, p, T + 10 * p, len(ages), c, None if age is None else T - age))
        lanes[lane] = pages
    df = spark.createDataFrame(rows, "crawl_timestamp long, lane_url string, page_no int, fetched_at long, "
                                     "n_cards int, card_pos int, posted_ts long")
    got = {}
    for r in cut_lane_rows(df, _runs(spark, **limits)).collect():
        reason, out = got.setdefault(r.lane_url, (r.abortion_reason, []))
        out.append((r.page_no, r.card_pos))
    got = {k: (reason, sorted(out, key=lambda x: (x[0], -1 if x[1] is None else x[1]))) for k, (reason, out) in got.items()}
    assert got == _cut_by_walking(lanes, limits)
