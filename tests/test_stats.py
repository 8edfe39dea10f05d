"""Lane statistics reduced to run summaries."""

from adtrail.operators.stats import run_summary_from_lanes

T = 1_700_000_000


def test_run_summary_of_four_lanes(spark):
    lanes = spark.createDataFrame(
        [(T, 1, "A (gewerblich)", 2, 30, "pages"), (T, 2, "A (privat)", 2, 50, "pages"),
         (T, 3, "B (gewerblich)", 1, 0, "blocked"), (T, 4, "B (privat)", 0, 0, None)],
        "crawl_timestamp long, lane_ord int, category_label string, n_pages long, n_articles long, "
        "abortion_reason string")
    runs = spark.createDataFrame([(T, T + 10, 50, None, None, None, True, None)],
                                 "start_timestamp long, end_timestamp long, max_pages int, max_articles int, "
                                 "max_age long, categories array<string>, separate_business_ads boolean, "
                                 "max_runtime long")
    r = run_summary_from_lanes(lanes, runs, with_reasons=True).first()
    assert (r.n_categories, r.total_pages, r.total_articles) == (4, 5, 80)
    assert (r.pages_per_second, r.articles_per_second) == (0.5, 8.0)
    assert (r.min_articles_category, r.min_articles_per_category) == ("B (gewerblich)", 0)
    assert (r.max_pages_category, r.max_pages_per_category) == ("A (gewerblich)", 2)
    assert r.abortion_reasons == ["pages", "blocked", None]


def test_zero_or_unknown_duration_gives_no_rates(spark):
    lanes = spark.createDataFrame([(T, 1, "A (all)", 1, 3, None)],
                                  "crawl_timestamp long, lane_ord int, category_label string, n_pages long, "
                                  "n_articles long, abortion_reason string")
    runs = spark.createDataFrame([(T, T, 50, None, None, None, False, None)],
                                 "start_timestamp long, end_timestamp long, max_pages int, max_articles int, "
                                 "max_age long, categories array<string>, separate_business_ads boolean, "
                                 "max_runtime long")
    r = run_summary_from_lanes(lanes, runs).first()
    assert r.pages_per_second is None and r.articles_per_second is None


def test_stop_reason_mix_per_day(spark):
    from adtrail.operators.stats import stop_reason_mix

    day2 = T + 86400
    lanes = spark.createDataFrame(
        [(T, "pages"), (T, "pages"), (T, None), (T + 60, "blocked"), (day2, None)],
        "crawl_timestamp long, abortion_reason string")
    got = {(str(r.crawl_date), r.abortion_reason): (r.n_lanes, r.n_runs, r.share)
           for r in stop_reason_mix(lanes).collect()}
    # T is 2023-11-14 23:13:20 in Berlin; a day later is 2023-11-15.
    assert got == {
        ("2023-11-14", "pages"): (2, 1, 0.5),
        ("2023-11-14", None): (1, 1, 0.25),
        ("2023-11-14", "blocked"): (1, 1, 0.25),
        ("2023-11-15", None): (1, 1, 1.0),
    }


def test_nightly_status_report_lists_runs_since_midnight_with_day_count(spark):
    import datetime as dt

    from adtrail import schemas
    from adtrail.operators.stats import nightly_status_report

    day = dt.date(2023, 11, 14)
    midnight = 1699916400  # 2023-11-14 00:00 in Berlin
    rows = []
    for i, (d, link, sub) in enumerate([(day, "a", "X"), (day, "a", "X"), (day, "b", "X"), (day, None, "X"),
                                        (day - dt.timedelta(days=1), "c", "X")], start=1):
        r = {f: None for f in schemas.LISTINGS.fieldNames()}
        r.update(id=i, crawl_date=d, link=link, sub_category=sub)
        rows.append(r)
    listings = spark.createDataFrame(rows, schemas.LISTINGS)
    log = spark.createDataFrame(
        [(midnight - 60, 10, 2, 3, 40, 4.0), (midnight, 10, 2, 3, 40, 4.0), (midnight + 3600, 20, 2, 4, 50, 2.5),
         (midnight + 86400 + 60, 30, 1, 1, 5, None)],
        "start_timestamp long, duration long, n_categories long, total_pages long, total_articles long, "
        "articles_per_second double")
    got = [tuple(r) for r in nightly_status_report(listings, log, day).orderBy("start_timestamp").collect()]
    assert got == [
        (day, 3, midnight + 3600, "01:00:00", 20, 2, 4, 50, 2.5),
        (day, 3, midnight + 86400 + 60, "00:01:00", 30, 1, 1, 5, None),
    ]
    assert nightly_status_report(listings, log.where("start_timestamp < 0"), day).count() == 0


def test_lane_history_across_runs(spark):
    from adtrail.operators.stats import lane_history

    lanes = spark.createDataFrame(
        [(T, "Tische", True, 2, 50, "pages"), (T + 3600, "Tische", True, 1, 20, None),
         (T + 7200, "Tische", True, 2, 54, "pages"), (T, "Tische", False, 1, 3, None),
         (T, "Misc", None, 0, 0, "blocked"), (T + 3600, "Misc", None, 1, 7, None)],
        "crawl_timestamp long, sub_category string, is_business_ad boolean, n_pages long, n_articles long, "
        "abortion_reason string")
    got = {(r.sub_category, r.is_business_ad): r for r in lane_history(lanes).collect()}
    assert set(got) == {("Tische", True), ("Tische", False), ("Misc", None)}
    t = got[("Tische", True)]
    assert (t.n_runs, t.n_page_limit, t.max_pages, t.first_run, t.last_run, t.last_reason) == (3, 2, 2, T, T + 7200, "pages")
    assert t.page_limit_share == 2 / 3 and t.mean_pages == 5 / 3 and t.mean_articles == 124 / 3
    m = got[("Misc", None)]
    assert (m.n_runs, m.n_page_limit, m.page_limit_share, m.last_reason) == (2, 0, 0.0, None)


def test_upload_rates_give_the_page_delay_that_keeps_up(spark):
    from adtrail.operators.analytics import upload_rates

    # Uploads at 10, 40 and 100 per second in three one-minute windows: a 25-card page must
    # be fetched every 2.5, 0.625 and 0.25 seconds to see every new listing.
    rows, start = [], 1_700_000_040
    for w, per_second in enumerate((10, 40, 100)):
        for i in range(per_second * 60):
            rows.append((f"https://ads.example/s-anzeige/{w}-{i}", start + w * 60 + i % 60, False))
    listings = spark.createDataFrame(rows, "link string, timestamp long, top_ad boolean")
    got = {r.window_start: (r.n_new, r.rate, r.max_delay) for r in upload_rates(listings, window=60).collect()}
    assert got == {start: (600, 10.0, 2.5), start + 60: (2400, 40.0, 0.625), start + 120: (6000, 100.0, 0.25)}


def test_fetch_pacing_per_lane(spark):
    from adtrail.operators.stats import fetch_pacing

    pages = spark.createDataFrame(
        [(1, T, "A", 1, T + 5), (2, T, "A", 2, T + 7), (3, T, "A", 2, T + 90), (4, T, "A", 3, T + 13),
         (5, T, "B", 1, T + 6)],
        "fetch_id long, crawl_timestamp long, lane_url string, page_no int, fetched_at long")
    got = {r.lane_url: tuple(r)[2:] for r in fetch_pacing(pages).collect()}
    # Page 2 of lane A was stored twice; its first fetch (id 2, at T + 7) counts.
    assert got == {"A": (3, T + 5, T + 13, 4.0, 6), "B": (1, T + 6, T + 6, None, None)}
