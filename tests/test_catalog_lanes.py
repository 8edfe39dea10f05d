"""Catalogue to lanes: first sub-category per name, selection, seller split, chaining."""

import pytest

from adtrail.operators import catalog, extract, lanes
from tests.test_html import CATALOG

T = 1640785800


def _parsed(spark, pages):
    rows = [(i + 1, url, kind, T, T + i, lane, no, html) for i, (url, kind, lane, no, html) in enumerate(pages)]
    df = spark.createDataFrame(rows, "fetch_id long, url string, kind string, crawl_timestamp long, "
                                     "fetched_at long, lane_url string, page_no int, html string")
    return extract.parse_pages(df)


def _runs(spark, categories, split=True, max_pages=50):
    return spark.createDataFrame(
        [(T, T + 60, max_pages, None, None, categories, split, None)],
        "start_timestamp long, end_timestamp long, max_pages int, max_articles int, max_age long, "
        "categories array<string>, separate_business_ads boolean, max_runtime long")


def _lanes(spark, categories, split=True):
    parsed = _parsed(spark, [("https://ads.example/kategorien", "catalog", None, None, CATALOG)])
    cats = extract.extract_categories(parsed)
    return cats, lanes.build_lanes(catalog.first_subcategories(cats), _runs(spark, categories, split))


def test_catalogue_gives_five_categories(spark):
    cats, _ = _lanes(spark, None)
    rows = sorted((r.cat_pos, r.name, r.n_articles, r.parent) for r in cats.collect())
    assert rows == [(1, "Haus, Hof", 1234, None), (2, "Tische", 1200, "Haus, Hof"), (3, "Misc", 34, "Haus, Hof"),
                    (4, "Technik", 5, None), (5, "Misc", 5, "Technik")]


def test_lane_counts_by_selection(spark):
    assert _lanes(spark, None)[1].count() == 4
    assert _lanes(spark, ["Haus, Hof"])[1].count() == 4
    assert _lanes(spark, ["Tische"])[1].count() == 2
    assert _lanes(spark, ["Technik"])[1].count() == 0
    assert _lanes(spark, [])[1].count() == 0


def test_first_lane_and_unsplit_lanes(spark):
    first = _lanes(spark, None)[1].orderBy("lane_ord").first()
    assert (first.category_label, first.lane_url, first.is_business_ad) == (
        "Tische (gewerblich)", "https://ads.example/tische/anbieter:gewerblich/c1", True)
    unsplit = _lanes(spark, None, split=False)[1].orderBy("lane_ord").collect()
    assert [(r.lane_ord, r.lane_url, r.is_business_ad, r.category_label) for r in unsplit] == [
        (1, "https://ads.example/tische/c1", None, "Tische (all)"),
        (2, "https://ads.example/misc/c2", None, "Misc (all)")]


def _page(n_cards, next_href):
    cards = "".join(f'<article class="aditem"><div class="aditem-main--middle"><h2><a href="/ad/{i}">x</a></h2></div></article>'
                    for i in range(n_cards))
    nxt = f'<a class="pagination-next" href="{next_href}"></a>' if next_href else ""
    return f"<html><body>{cards}{nxt}</body></html>"


def test_chaining_follows_next_links_and_stops_at_cycles(spark):
    base = "https://ads.example"
    pages = [
        (f"{base}/kategorien", "catalog", None, None, CATALOG),
        (f"{base}/tische/anbieter:gewerblich/c1", "results", None, None, _page(2, "/t/seite:2")),
        (f"{base}/t/seite:2", "results", None, None, _page(2, "/t/seite:3")),
        (f"{base}/t/seite:3", "results", None, None, _page(1, "/tische/anbieter:gewerblich/c1")),
        (f"{base}/orphan", "results", None, None, _page(1, None)),
    ]
    parsed = _parsed(spark, pages)
    runs = _runs(spark, ["Tische"])
    lane_df = lanes.build_lanes(catalog.first_subcategories(extract.extract_categories(parsed)), runs)
    index = extract.index_pages(parsed)
    chained = {(r.fetch_id, r.lane_url, r.page_no) for r in lanes.chain_pages(index, lane_df, runs).collect()}
    lane = f"{base}/tische/anbieter:gewerblich/c1"
    assert chained == {(2, lane, 1), (3, lane, 2), (4, lane, 3)}
    recovered = {(r.fetch_id, r.lane_url, r.page_no) for r in lanes.recover_page_lanes(index, lane_df, runs).collect()}
    assert recovered == chained
    limited = lanes.chain_pages(index, lane_df, _runs(spark, ["Tische"], max_pages=2))
    assert sorted(r.page_no for r in limited.collect()) == [1, 2]


def test_new_categories_and_count_trend(spark):
    later = CATALOG.replace("(34)", "(40)").replace(
        '<li><a href="/tische/c1">', '<li><a href="/neu/c7">Neu</a></li><li><a href="/tische/c1">')
    rows = [(1, "u", "catalog", T, T, None, None, CATALOG), (2, "u", "catalog", T + 3600, T + 3600, None, None, later),
            (3, "u", "catalog", T + 3600, T + 3601, None, None, CATALOG)]
    df = spark.createDataFrame(rows, "fetch_id long, url string, kind string, crawl_timestamp long, "
                                     "fetched_at long, lane_url string, page_no int, html string")
    cats = extract.extract_categories(extract.parse_pages(df))
    assert [(r.parent, r.name) for r in catalog.new_categories(cats).collect()] == [("Haus, Hof", "Neu")]
    trend = {(r.parent, r.name): r.delta for r in catalog.category_count_trend(cats).collect()}
    assert trend[("Haus, Hof", "Misc")] == 6
    assert trend[("Haus, Hof", "Tische")] == 0
    assert ("Haus, Hof", "Neu") not in trend


def _chain_by_search(pages, lane_starts, limits):
    """Brute force: from each lane's start page, search along next links, keeping each page's
    smallest number within the run's page limit."""
    by_url = {}
    for fetch_id, run, url, _ in pages:
        by_url.setdefault((run, url), []).append(fetch_id)
    nxt = {}
    for _, run, url, next_url in pages:
        if next_url is not None and (run, next_url) in by_url:
            nxt.setdefault((run, url), set()).add(next_url)
    out = set()
    for run, lane in lane_starts:
        if (run, lane) not in by_url:
            continue
        best, frontier, k = {lane: 1}, [lane], 1
        while frontier and (limits[run] is None or k < limits[run]):
            k += 1
            frontier = [v for u in frontier for v in nxt.get((run, u), ()) if v not in best]
            for v in frontier:
                best[v] = k
        out |= {(f, lane, n) for url, n in best.items() for f in by_url[(run, url)]}
    return out


@pytest.mark.parametrize("seed", range(6))
def test_chaining_matches_search_on_random_link_graphs(spark, seed):
    import random

    rng = random.Random(seed)
    pages, lane_starts, limits, fetch_id = [], [], {}, 0
    for run in (1, 2):
        limits[run] = rng.choice([None, 1, 3, 7])
        urls = [f"u{i}" for i in range(rng.randint(5, 40))]
        for url in urls:
            copies = 2 if rng.random() < 0.1 else 1
            for _ in range(copies):
                fetch_id += 1
                roll = rng.random()
                target = None if roll < 0.1 else ("missing" if roll < 0.15 else rng.choice(urls))
                pages.append((fetch_id, run, url, target))
        lane_starts += [(run, url) for url in rng.sample(urls, 3)] + [(run, "absent")]
    index = spark.createDataFrame(pages, "fetch_id long, crawl_timestamp long, url string, next_url string")
    lane_df = spark.createDataFrame(lane_starts, "crawl_timestamp long, lane_url string")
    runs = spark.createDataFrame([(r, m) for r, m in limits.items()], "start_timestamp long, max_pages int")
    got = {(r.fetch_id, r.lane_url, r.page_no) for r in lanes.chain_pages(index, lane_df, runs).collect()}
    assert got == _chain_by_search(pages, lane_starts, limits)
