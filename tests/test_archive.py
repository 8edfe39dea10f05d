"""Whole crawl job over an archive: totals agree between lanes and runs, and the result does
not depend on how the archive is split into partitions."""

from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.operators import extract
from adtrail.plans.archive import ArchiveRun, with_storage_ids
from adtrail.sources.tables import read_pages, read_runs
from tests.archives import SITE, T, catalogue, pages_table, result_page, runs_table


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_lane_totals_add_up_to_run_totals(spark, sf001):
    job = ArchiveRun(read_pages(spark, sf001), read_runs(spark, sf001))
    lanes = job.lane_stats.groupBy("crawl_timestamp").agg(
        F.count(F.lit(1)).alias("n"), F.sum("n_pages").alias("pages"), F.sum("n_articles").alias("articles"))
    runs = {r.start_timestamp: (r.n_categories, r.total_pages, r.total_articles) for r in job.run_summary.collect()}
    assert runs == {r.crawl_timestamp: (r.n, r.pages, r.articles) for r in lanes.collect()}
    kept_cards = job.listings.groupBy("crawl_timestamp").count()
    assert {r.crawl_timestamp: r["count"] for r in kept_cards.collect()} == {k: v[2] for k, v in runs.items() if v[2]}


def test_archive_result_does_not_depend_on_partitioning(spark, sf001):
    pages, runs = read_pages(spark, sf001), read_runs(spark, sf001)
    base = ArchiveRun(pages, runs)
    split = ArchiveRun(pages.repartition(13, "fetch_id"), runs.repartition(3))
    assert _sorted(split.listings.collect()) == _sorted(base.listings.collect())
    assert _sorted(split.lane_stats.collect()) == _sorted(base.lane_stats.collect())


def test_lanes_are_unique_per_run(spark, data_dir):
    import os

    for tables in ("sf0.01", "odd"):
        root = os.path.join(data_dir, tables)
        lanes = ArchiveRun(read_pages(spark, root), read_runs(spark, root)).lanes
        n = lanes.count()
        assert n > 0
        assert lanes.select("crawl_timestamp", "lane_url").distinct().count() == n
        assert lanes.select("crawl_timestamp", "lane_ord").distinct().count() == n


def test_cards_repeated_on_the_next_page_count_once_per_day(spark):
    from adtrail.operators.dedup import daily_listing_count
    from tests.test_html import CATALOG

    # One unsplit lane of a made-up run: page 2 repeats the last card of page 1, as happens
    # when a listing is uploaded while the crawl pages through the list.
    def page(ids, next_href):
        cards = "".join(f'<article class="aditem"><div class="aditem-main--middle"><h2><a href="/ad/{i}">Ad {i}</a>'
                        f"</h2></div></article>" for i in ids)
        nxt = f'<a class="pagination-next" href="{next_href}"></a>' if next_href else ""
        return f"<html><body>{cards}{nxt}</body></html>"

    t, lane = 1640785800, "https://ads.example/tische/c1"
    rows = [(1, "https://ads.example/kategorien", "catalog", t, t, None, None, CATALOG),
            (2, lane, "results", t, t + 1, lane, 1, page([1, 2], "/tische/seite:2/c1")),
            (3, "https://ads.example/tische/seite:2/c1", "results", t, t + 2, lane, 2, page([2, 3], None))]
    pages = spark.createDataFrame(rows, "fetch_id long, url string, kind string, crawl_timestamp long, "
                                        "fetched_at long, lane_url string, page_no int, html string")
    runs = spark.createDataFrame([(t, t + 60, 50, None, None, ["Tische"], False, None)],
                                 "start_timestamp long, end_timestamp long, max_pages int, max_articles int, "
                                 "max_age long, categories array<string>, separate_business_ads boolean, "
                                 "max_runtime long")
    listings = ArchiveRun(pages, runs).listings
    assert sorted(r.link for r in listings.collect()) == [
        "https://ads.example/ad/1", "https://ads.example/ad/2", "https://ads.example/ad/2", "https://ads.example/ad/3"]
    assert [r.n_listings for r in daily_listing_count(listings).collect()] == [3]


def test_pages_of_one_split_are_parsed_in_several_tasks(spark):
    rows = [(i, f"/{i}", "results", T, T + i, None, None, result_page([i])) for i in range(64)]
    pages = pages_table(spark, rows).coalesce(1).union(pages_table(spark, []).repartition(20))
    parsed = extract.parse_pages(pages).select("fetch_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.fetch_id for r in parsed) == list(range(64)) and len({r.task for r in parsed}) > 3


def test_storage_ids_of_large_fetch_ids(spark):
    fetches = [7, 9_223_372_036_854, 9_223_372_036_855, 1_795_626_019_000_000_000]
    cards = spark.createDataFrame([(f, c) for f in fetches for c in (1, 2)], "fetch_id long, card_pos int")
    ids = {(r.fetch_id, r.card_pos): r.id for r in with_storage_ids(cards).collect()}
    assert ids[7, 2] == 7_000_002 and len(set(ids.values())) == 8
    assert all(ids[f, c] < 0 for f in fetches[2:] for c in (1, 2))


def test_crawl_job_over_large_fetch_ids(spark, tmp_path):
    lane, first = f"{SITE}/tische/c1", 10_000_000_000_000
    rows = [(first, f"{SITE}/kategorien", "catalog", T, T, None, None, catalogue({"Haus": [("Tische", 3)]})),
            (first + 1, lane, "results", T, T + 1, lane, 1, result_page([1, 2, 3]))]
    pages_table(spark, rows).write.parquet(f"{tmp_path}/page_archive.parquet")
    runs_table(spark, T).write.parquet(f"{tmp_path}/crawl_runs.parquet")
    found = jobs.crawl_archive_to_listings(spark, str(tmp_path)).collect()
    assert sorted(r.link for r in found) == [f"{SITE}/ad/{i}" for i in (1, 2, 3)] and len({r.id for r in found}) == 3
