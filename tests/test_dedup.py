"""Daily dedup, repost flags, storage ids and replayed rows."""

import datetime as dt

from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators import dedup

D1, D2 = dt.date(2026, 10, 1), dt.date(2026, 10, 2)


def _listings(spark, rows):
    """Rows as dicts of the columns that matter; others are NULL. Order = arrival order."""
    full = []
    for i, r in enumerate(rows, start=1):
        base = {f: None for f in schemas.LISTINGS.fieldNames()}
        base.update(id=i, crawl_timestamp=100, fetched_at=100 + i, lane_ord=1, page_no=1, card_pos=i,
                    landed_at=dt.datetime(2026, 10, 1, 12), top_ad=False, lane_url="L", crawl_date=D1,
                    tags=[], errors=[])
        base.update(r)
        full.append(base)
    return spark.createDataFrame(full, schemas.LISTINGS)


def test_daily_dedup_keeps_first_per_key_and_day(spark):
    rows = [dict(crawl_date=d, link=l, sub_category=s) for d, l, s in
            [(D1, "a", "X"), (D1, "a", "X"), (D1, "a", "Y"), (D1, None, "X"), (D1, None, "X"), (D2, "a", "X")]]
    df = _listings(spark, rows)
    kept = sorted(r.id for r in dedup.dedup_listings(df).collect())
    assert kept == [1, 3, 4, 6]
    assert {r.crawl_date: r.n_listings for r in dedup.daily_listing_count(df).collect()} == {D1: 3, D2: 1}


def test_dedup_is_idempotent_and_ignores_partitioning(spark, sf001):
    from adtrail.sources.tables import read_listings

    listings = read_listings(spark, sf001)
    once = dedup.dedup_listings(listings)
    twice = dedup.dedup_listings(once)
    shuffled = dedup.dedup_listings(listings.repartition(7, "name").sortWithinPartitions(F.rand(3)))
    ids = sorted(r.id for r in once.select("id").collect())
    assert ids == sorted(r.id for r in twice.select("id").collect())
    assert ids == sorted(r.id for r in shuffled.select("id").collect())


def test_dedup_plan_limits_each_key_before_the_shuffle(spark, sf001):
    from adtrail.sources.tables import read_listings

    plan = dedup.dedup_listings(read_listings(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_content_duplicates(spark):
    rows = [dict(name=n, price=p, top_ad=t, sub_category="S", postal_code="1", timestamp=5)
            for n, p, t in [("a", 5, True), ("a", 5, False), ("a", 5, False), ("a", 5, True),
                            ("b", None, False), ("b", None, False)]]
    got = {r.id: (r.is_duplicate, r.dup_running) for r in dedup.flag_content_duplicates(_listings(spark, rows)).collect()}
    assert {i for i, (d, _) in got.items() if d} == {3, 4, 6}
    assert [got[i][1] for i in range(1, 7)] == [0, 0, 1, 2, 2, 3]


def test_assign_ids_continue_across_runs(spark):
    rows = [dict(crawl_timestamp=200, link="x"), dict(crawl_timestamp=100, link="y"),
            dict(crawl_timestamp=100, link="z", fetched_at=1), dict(crawl_timestamp=300, crawl_date=D2)]
    got = {r.id: r.day_seq for r in dedup.assign_ids(_listings(spark, rows)).collect()}
    assert got == {3: 1, 2: 2, 1: 3, 4: 1}


def test_replayed_rows(spark):
    rows = [dict(card_pos=1, name="a", landed_at=dt.datetime(2026, 10, 1, 12)),
            dict(card_pos=1, name="a", landed_at=dt.datetime(2026, 10, 1, 13)),
            dict(card_pos=1, name="b", landed_at=dt.datetime(2026, 10, 1, 14)),
            dict(card_pos=2, name="c")]
    df = _listings(spark, rows).withColumn("fetched_at", F.lit(5).cast("long"))
    got = {r.id: (r.original_id, r.identical) for r in dedup.find_replayed_rows(df).collect()}
    assert got == {2: (1, True), 3: (1, False)}


def test_first_sightings_flag_the_rows_daily_dedup_keeps(spark):
    rows = [dict(crawl_date=d, link=l, sub_category=s) for d, l, s in
            [(D1, "a", "X"), (D1, "a", "X"), (D1, None, "X"), (D1, None, "X"), (D2, "a", "X"), (D1, "a", "Y")]]
    df = _listings(spark, rows)
    flagged = {r.id: r.is_first for r in dedup.first_sightings(df).collect()}
    kept = {r.id for r in dedup.dedup_listings(df).collect()}
    assert flagged == {i: i in kept for i in range(1, 7)}
    assert kept == {1, 3, 5, 6}
