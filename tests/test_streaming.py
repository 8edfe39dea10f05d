"""Streams over listing files landing in several parts, stopped and restarted from their
checkpoints, end where the batch jobs end."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from adtrail import schemas
from adtrail.operators.dedup import daily_listing_count
from adtrail.operators.stats import stored_lanes
from adtrail.plans.archive import ArchiveRun, with_storage_ids
from adtrail.sources.tables import read_listings, read_runs
from adtrail.streaming import ingest
from adtrail.streaming import listings as streams


def _land(sf_dir, folder, table, parts, sort_key):
    """Copy a table into ``parts`` files, in ``sort_key`` order, into a landing folder."""
    data = pq.read_table(os.path.join(sf_dir, f"{table}.parquet")).sort_by(sort_key)
    size = -(-data.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        paths.append(path)
    return paths


def _hold_back(paths, n, holding):
    """Move the last ``n`` files aside so the first run sees only the earlier ones."""
    os.makedirs(holding, exist_ok=True)
    moved = []
    for p in paths[-n:]:
        target = os.path.join(holding, os.path.basename(p))
        os.rename(p, target)
        moved.append((target, p))
    return moved


@pytest.fixture()
def landed(sf001, scratch):
    folder = os.path.join(scratch, "landing")
    paths = _land(sf001, folder, "articles", 4, [("landed_at", "ascending"), ("id", "ascending")])
    moved = _hold_back(paths, 2, os.path.join(scratch, "later"))
    return folder, moved


def _release(moved):
    for src, dst in moved:
        os.rename(src, dst)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_daily_counts_survive_restart(spark, sf001, scratch, landed):
    folder, moved = landed
    out = os.path.join(scratch, "out")
    streams.stream_daily_counts(streams.read_listing_stream(spark, folder, max_files_per_trigger=1), out)
    _release(moved)
    streams.stream_daily_counts(streams.read_listing_stream(spark, folder, max_files_per_trigger=1), out)
    final = streams.read_daily_counts(spark, out)
    assert _sorted(final.collect()) == _sorted(daily_listing_count(read_listings(spark, sf001)).collect())


def test_lane_stats_survive_restart(spark, sf001, scratch, landed):
    folder, moved = landed
    out = os.path.join(scratch, "out")
    key = ["crawl_timestamp", "lane_url"]
    streams.run_to_sink(spark, streams.stream_lane_stats(streams.read_listing_stream(spark, folder, max_files_per_trigger=1)), out, key)
    _release(moved)
    final = streams.run_to_sink(spark, streams.stream_lane_stats(streams.read_listing_stream(spark, folder, max_files_per_trigger=1)), out, key)
    batch = stored_lanes(read_listings(spark, sf001)).select(*key, "n_pages", "n_articles")
    assert _sorted(final.select(*key, "n_pages", "n_articles").collect()) == _sorted(batch.collect())


def test_dedup_stream_emits_each_key_once_across_restart(spark, sf001, scratch, landed):
    folder, moved = landed
    out = os.path.join(scratch, "out")
    streams.run_dedup_to_sink(spark, streams.stream_dedup(streams.read_listing_stream(spark, folder, max_files_per_trigger=1)), out)
    _release(moved)
    rows = streams.run_dedup_to_sink(spark, streams.stream_dedup(streams.read_listing_stream(spark, folder, max_files_per_trigger=1)), out)
    keys = [(r.crawl_date, r.link, r.sub_category) for r in rows.collect()]
    expected = read_listings(spark, sf001).select("crawl_date", "link", "sub_category").distinct().collect()
    assert len(keys) == len(set(keys))
    assert set(keys) == {tuple(r) for r in expected}


def test_page_ingest_of_runs_in_several_files_survives_restart(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.1")
    folder, later, out = (os.path.join(scratch, d) for d in ("pages", "later", "out"))
    data = pq.read_table(os.path.join(sf, "page_archive.parquet")).sort_by("fetch_id")
    runs = sorted(set(data.column("crawl_timestamp").to_pylist()))[:3]
    os.makedirs(folder)
    os.makedirs(later)
    for i, ts in enumerate(runs):
        pages = data.filter(pc.equal(data.column("crawl_timestamp"), ts))
        half = pages.num_rows // 2
        pq.write_table(pages.slice(0, half), os.path.join(folder, f"run-{i}-a.parquet"))
        pq.write_table(pages.slice(half), os.path.join(later if i else folder, f"run-{i}-b.parquet"))
    run_table = read_runs(spark, sf).where(F.col("start_timestamp").isin(runs))
    ingest.stream_ingest(ingest.read_page_stream(spark, folder, max_files_per_trigger=1), run_table, out)
    for name in os.listdir(later):
        os.rename(os.path.join(later, name), os.path.join(folder, name))
    ingest.stream_ingest(ingest.read_page_stream(spark, folder, max_files_per_trigger=1), run_table, out)

    batch = ArchiveRun(spark.read.schema(schemas.PAGES).parquet(folder), run_table)
    streamed = ingest.read_ingested(spark, out, "listings").select("id", "link", "crawl_timestamp")
    assert _sorted(streamed.collect()) == _sorted(with_storage_ids(batch.listings).select("id", "link", "crawl_timestamp").collect())
    lanes = ingest.read_ingested(spark, out, "lane_stats").select(*batch.lane_stats.columns)
    assert _sorted(lanes.collect()) == _sorted(batch.lane_stats.collect())


def test_pages_of_a_run_are_stored_together(spark, data_dir, scratch):
    sf = os.path.join(data_dir, "sf0.1")
    folder, out = os.path.join(scratch, "pages"), os.path.join(scratch, "out")
    data = pq.read_table(os.path.join(sf, "page_archive.parquet"))
    runs = sorted(set(data.column("crawl_timestamp").to_pylist()))[:2]
    own = [data.filter(pc.equal(data.column("crawl_timestamp"), ts)) for ts in runs]
    os.makedirs(folder)
    for i in range(4):
        with pq.ParquetWriter(os.path.join(folder, f"{i}.parquet"), data.schema) as file:
            for pages in own:
                file.write_table(pages.slice(2 * i, 2))
    ingest.stream_ingest(ingest.read_page_stream(spark, folder), read_runs(spark, sf).where(F.col("start_timestamp").isin(runs)), out)
    stored = [os.path.dirname(f) for f in spark.read.parquet(f"{out}/pages").inputFiles()]
    assert len(stored) == len(set(stored)) == len(runs)
