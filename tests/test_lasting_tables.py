"""Tables kept from night to night: the category list and the days repaired for late listings. All
rows are made up unless they come from the test tables."""

import datetime as dt
import itertools
import os

from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.operators.catalog import new_categories
from adtrail.operators.dedup import daily_listing_count, dedup_listings
from adtrail.plans.archive import ArchiveRun
from adtrail.sources import category_list, late_days
from adtrail.sources.tables import read_listings
from tests.archives import SITE, T, catalogue, listings_table, pages_table, runs_table

CATALOGUES = {
    T: {"Haus": [("Tische", 5), ("Betten", 1)]},
    T + 100: {"Haus": [("Tische", 6), ("Tische", 8)], "Rad": []},
    T + 200: None,
    T + 300: {"Haus": [("Tische", 7)], "Hobby": [("Tische", 2)]}}


def _catalogues(spark, *runs):
    rows = []
    for run in runs:
        page = lambda fetch, html: (fetch, f"{SITE}/k", "catalog", run, run, None, None, html)
        html = "" if CATALOGUES[run] is None else catalogue(CATALOGUES[run])
        # Every catalogue is stored again later, with a category that must not count.
        rows += [page(run * 2, html), page(run * 2 + 1, catalogue({"Later": []}))]
    return pages_table(spark, rows)


def _read(spark, folder):
    rows = category_list.read_category_list(spark, folder).collect()
    return {(r.parent, r.name): (r.first_seen - T, r.last_seen - T, r.n_catalogues, r.n_articles, r.active) for r in rows}


def test_category_list_keeps_vanished_categories(spark, scratch):
    assert category_list.merge_catalogues(_catalogues(spark, *CATALOGUES), scratch) == 4
    assert _read(spark, scratch) == {
        (None, "Haus"): (0, 300, 3, 9, True), ("Haus", "Tische"): (0, 300, 3, 7, True), ("Haus", "Betten"): (0, 0, 1, 1, False),
        (None, "Rad"): (100, 100, 1, 9, False), (None, "Hobby"): (300, 300, 1, 9, True), ("Hobby", "Tische"): (300, 300, 1, 2, True)}


def test_merges_can_be_repeated_and_come_in_any_order(spark, scratch):
    whole = f"{scratch}/whole"
    category_list.merge_catalogues(_catalogues(spark, *CATALOGUES), whole)
    for i, order in enumerate([(T + 300, T, T + 200, T + 100), (T + 200, T + 100, T + 300, T)]):
        folder = f"{scratch}/{i}"
        for n, run in enumerate(order, 1):
            assert category_list.merge_catalogues(_catalogues(spark, *order[:n]), folder) == 1, run
        assert category_list.merge_catalogues(_catalogues(spark, *CATALOGUES), folder) == 0
        assert _read(spark, folder) == _read(spark, whole)


def test_category_list_without_categories(spark, scratch):
    category_list.merge_catalogues(_catalogues(spark, T + 200), scratch)
    assert _read(spark, scratch) == {}


def test_new_categories_are_those_since_the_last_catalogue_that_is_not_blank(spark):
    archive = ArchiveRun(_catalogues(spark, *CATALOGUES), runs_table(spark, *CATALOGUES))
    found = sorted((r.crawl_timestamp - T, r.parent or "", r.name) for r in new_categories(archive.run_categories).collect())
    assert found == [(100, "", "Rad"), (300, "", "Hobby"), (300, "Hobby", "Tische")]


def _utc(day, hour, minute=0):
    return dt.datetime(2026, 10, day, hour, minute, tzinfo=dt.timezone.utc)


def test_each_night_reports_the_days_that_got_rows(spark, scratch):
    # The clock in Berlin is two hours ahead until 25 October 2026, then one: a night starts at 23:00
    # UTC of the day before, then at 00:00.
    landings = [(23, "a", _utc(23, 10)), (23, "a", _utc(23, 11)), (23, None, _utc(23, 22, 59)), (23, None, _utc(23, 23)), (23, "b", _utc(24, 5)),
                (23, "c", _utc(24, 23, 30)), (24, "a", _utc(24, 9)), (24, "b", _utc(27, 0)), (24, "c", None), (26, "a", _utc(26, 23, 30)), (26, "b", _utc(27, 0))]
    rows = [{"id": i, "crawl_date": dt.date(2026, 10, day), "link": link, "landed_at": at} for i, (day, link, at) in enumerate(landings)]
    report = late_days.revise_days(listings_table(spark, rows), scratch).collect()
    assert sorted((r.crawl_date.day, r.night.day, r.n_landed, r.n_listings, r.n_added) for r in report) == [
        (23, 24, 3, 2, 2), (23, 25, 2, 3, 1), (23, 26, 1, 4, 1),
        # A row without a landing time counts for the first night.
        (24, 25, 2, 2, 2), (24, 28, 1, 3, 1),
        (26, 27, 1, 1, 1), (26, 28, 1, 2, 1)]


def _files(folder):
    return {os.path.relpath(os.path.join(place, name), folder) for place, _, names in os.walk(folder) for name in names if name.endswith(".parquet")}


def test_nights_one_by_one_end_where_all_at_once_do(spark, sf001, scratch):
    listings = read_listings(spark, sf001)
    whole = late_days.revise_days(listings, f"{scratch}/whole")
    expected = sorted(map(tuple, whole.collect()))
    found, before = [], set()
    for night in sorted({r[1] for r in expected}):
        report = [tuple(r) for r in late_days.revise_days(listings, f"{scratch}/nightly", until=night).collect()]
        assert {r[1] for r in report} == {night}
        after = _files(f"{scratch}/nightly/days")
        touched = {f"crawl_date={r[0]}" for r in report}
        # Days that got nothing keep their very files.
        assert {f for f in before if f.split("/")[0] not in touched} == {f for f in before & after if f.split("/")[0] not in touched}
        assert touched == {f.split("/")[0] for f in after - before}
        found, before = found + report, after
    assert sorted(found) == expected
    assert late_days.revise_days(listings, f"{scratch}/nightly").count() == 0
    ids = {r.id for r in dedup_listings(listings).collect()}
    for folder in ("whole", "nightly"):
        assert {r.id for r in spark.read.parquet(f"{scratch}/{folder}/days").select("id").collect()} == ids
    added = whole.groupBy("crawl_date").agg(F.sum("n_added").alias("n_listings"))
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, daily_listing_count(listings).collect()))


def test_crawl_snapshot_holds_categories_and_typed_listings(spark, data_dir):
    for folder in ("sf0.1", "odd"):
        root = os.path.join(data_dir, folder)
        rows = jobs.snapshot_last_crawl(spark, root).collect()
        pages = jobs.tables.read_pages(spark, root)
        last = pages.agg(F.max("crawl_timestamp")).first()[0]
        crawl = jobs.ArchiveRun(pages.where(F.col("crawl_timestamp") == last), jobs.tables.read_runs(spark, root))
        cats = [("category", r.fetch_id, r.cat_pos, last, r.name, r.n_articles, r.parent, None, None, None) for r in crawl.run_categories.collect()]
        cards = [("listing", r.fetch_id, r.card_pos, r.timestamp, r.name, None, None, r.price, r.link, r.sub_category) for r in crawl.listings.collect()]
        assert cats and cards
        assert sorted(map(tuple, rows), key=repr) == sorted(cats + cards, key=repr)
