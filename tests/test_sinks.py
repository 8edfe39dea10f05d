"""Round trips through the day-partitioned table, compaction, run log, snapshot and state."""

import datetime as dt
import os

from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.operators.stats import run_summary
from adtrail.sources import daily, snapshot, state
from adtrail.sources.tables import read_listings, read_runs


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_write_daily_appends_and_reads_back(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    days = sorted(r[0] for r in listings.select("crawl_date").distinct().collect())
    first = listings.where(F.col("crawl_date") == days[0])
    rest = listings.where(F.col("crawl_date") != days[0])
    daily.write_daily(first, scratch, "articles")
    before = _sorted(daily.read_day(spark, scratch, "articles", days[0]).collect())
    daily.write_daily(rest, scratch, "articles")
    assert _sorted(daily.read_daily(spark, scratch, "articles").collect()) == _sorted(listings.collect())
    assert _sorted(daily.read_day(spark, scratch, "articles", days[0]).collect()) == before
    assert daily.read_day(spark, scratch, "articles", dt.date(1999, 1, 1)).count() == 0
    assert daily.read_day(spark, os.path.join(scratch, "absent"), "articles", days[0]).count() == 0


def test_read_day_prunes_partitions(spark, sf001, scratch):
    daily.write_daily(read_listings(spark, sf001), scratch, "articles")
    plan = daily.read_day(spark, scratch, "articles", "2026-10-26")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(crawl_date" in plan


def test_compaction_is_idempotent_and_leaves_other_days(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    raw, dst = os.path.join(scratch, "raw"), os.path.join(scratch, "dst")
    daily.write_daily(listings, raw, "articles")
    days = sorted(r[0] for r in listings.select("crawl_date").distinct().collect())
    first = _sorted(daily.compact_day(spark, raw, "articles", dst, "articles", days[0]).collect())
    other = _sorted(daily.compact_day(spark, raw, "articles", dst, "articles", days[1]).collect())
    again = _sorted(daily.compact_day(spark, raw, "articles", dst, "articles", days[0]).collect())
    assert first == again
    assert _sorted(daily.read_day(spark, dst, "articles", days[1]).collect()) == other
    assert daily.read_daily(spark, raw, "articles").count() == listings.count()
    assert daily.compact_day(spark, raw, "articles", dst, "articles", dt.date(1999, 1, 1)).count() == 0


def test_snapshot_overwrites(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    path = os.path.join(scratch, "snap")
    snapshot.export_last_run(listings.where(F.col("crawl_timestamp") < 1793700000), path)
    snapshot.export_last_run(listings, path)
    last = listings.agg(F.max("crawl_timestamp")).first()[0]
    back = snapshot.read_snapshot(spark, path)
    assert back.count() == listings.where(F.col("crawl_timestamp") == last).count()
    assert _sorted(back.collect()) == _sorted(listings.where(F.col("crawl_timestamp") == last).collect())


def test_state_merge_rerun_and_order(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    days = sorted(r[0] for r in listings.select("crawl_date").distinct().collect())
    a, b = os.path.join(scratch, "a"), os.path.join(scratch, "b")
    for d in days:
        assert state.merge_day(spark, listings, a, d)
    assert not state.merge_day(spark, listings, a, days[0])
    for d in reversed(days):
        state.merge_day(spark, listings, b, d)
    assert _sorted(state.current_state(spark, a).collect()) == _sorted(state.current_state(spark, b).collect())
    assert state.current_state(spark, a).count() == listings.where("link IS NOT NULL").select("link").distinct().count()


def test_state_takes_late_rows_of_merged_days(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    early = listings.where("id % 7 <> 0")
    assert state.merge_days(spark, early, f"{scratch}/late")
    assert state.merge_days(spark, early, f"{scratch}/late") == []
    assert state.merge_days(spark, listings, f"{scratch}/late")
    state.merge_days(spark, listings, f"{scratch}/once")
    assert _sorted(state.current_state(spark, f"{scratch}/late").collect()) == _sorted(state.current_state(spark, f"{scratch}/once").collect())


def test_archive_category_and_lane_tables_round_trip(spark, sf001):
    from adtrail import jobs

    archive = jobs._archive(spark, sf001)
    cats = archive.categories.select(*jobs.tables.schemas.CATEGORIES.fieldNames())
    assert _sorted(jobs.archive_category_table(spark, sf001).collect()) == _sorted(cats.collect())
    stored = jobs.archive_lane_stats_table(spark, sf001)
    assert stored.count() == archive.lane_stats.count()
    assert _sorted(stored.drop("crawl_date").collect()) == _sorted(archive.lane_stats.collect())


def test_compaction_of_an_emptied_day_leaves_no_old_rows(spark, sf001, scratch):
    listings = jobs.tables.read_listings(spark, sf001)
    days = [r.crawl_date for r in listings.select("crawl_date").distinct().orderBy("crawl_date").limit(2).collect()]
    daily.write_daily(listings.where(F.col("crawl_date").isin(days)), scratch, "raw")
    kept = [daily.compact_day(spark, scratch, "raw", scratch, "clean", day).count() for day in days]
    assert min(kept) > 0
    daily.write_daily(listings.where(F.col("crawl_date") == days[1]), scratch, "later")
    assert daily.compact_day(spark, scratch, "later", scratch, "clean", days[0]).count() == 0
    assert daily.read_day(spark, scratch, "clean", days[1]).count() == kept[1]


def test_streams_read_folder_tables_whole(spark, sf001, scratch):
    """The same rows from a folder of files, the newest first, as from a single file."""
    listings = jobs.tables.read_listings(spark, sf001)
    listings.repartitionByRange(3, F.desc("crawl_timestamp")).write.parquet(f"{scratch}/articles.parquet")
    for job in (jobs.stream_daily_counts, jobs.stream_lane_stats):
        expected = sorted(map(str, job(spark, sf001).collect()))
        assert expected and sorted(map(str, job(spark, scratch).collect())) == expected


def test_jobs_read_one_day_of_a_partitioned_folder(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    daily.write_daily(listings, scratch, "articles.parquet")
    for job in (jobs.read_day, jobs.nightly_dedup_compaction):
        for day in (None, listings.agg(F.min("crawl_date")).first()[0], dt.date(1999, 1, 1)):
            assert _sorted(job(spark, scratch, day).collect()) == _sorted(job(spark, sf001, day).collect())
    plan = jobs.read_day(spark, scratch, "2026-10-26")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(crawl_date" in plan
