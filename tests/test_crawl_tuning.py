"""Coverage gaps, busy categories, stop limits and blocking, on made-up crawls with known answers."""

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from adtrail.operators import coverage, extract, stats, truncate
from adtrail.operators.dedup import dedup_listings
from adtrail.plans.archive import ArchiveRun, complete_listings
from adtrail.sources import tables
from tests.archives import SITE, T, catalogue, listings_table, pages_table, result_page, runs_table


def test_coverage_gaps(spark):
    seen = [("A", 1000, 1, 900), ("A", 1000, 2, 500), ("A", 2000, 1, 1500), ("A", 2000, 1, 1500), ("A", 2000, 2, 1000), ("A", 3000, 1, 2400),
            ("A", 3000, 1, None), ("A", 3000, 1, 0), ("A", 4000, 1, None), ("B", 3000, 1, 1200), ("B", 1000, 1, 900)]
    listings = listings_table(spark, [{"lane_url": lane, "crawl_timestamp": run, "page_no": page, "timestamp": posted} for lane, run, page, posted in seen])
    found = {(r.lane_url, r.crawl_timestamp): tuple(r)[2:] for r in coverage.crawl_coverage_gaps(listings, runs_table(spark, 1000, 2000, 3000, max_pages=2)).collect()}
    assert found == {
        ("A", 1000): (None, 500, None, None, True),
        ("A", 2000): (1000, 1000, True, 0, True),
        ("A", 3000): (2000, 2400, False, 400, False),
        ("A", 4000): (3000, None, None, None, False),
        # Run 2000 left the lane out.
        ("B", 1000): (None, 900, None, None, False),
        ("B", 3000): (1000, 1200, False, 200, False)}


@pytest.mark.parametrize("seed", range(3))
def test_split_plan_matches_sorting_each_category(spark, seed):
    draw = random.Random(seed)
    areas = {"10": "north", "11": "north", "80": "south"}
    rows = [{"sub_category": draw.choice("XXXY"), "link": draw.choice([None, *map(str, range(300))]), "timestamp": draw.choice([None, 0, T + draw.randint(0, 30_000)]),
             "postal_code": draw.choice(["10115", "11", "80331", "99999", "", None]), "crawl_timestamp": T + i, "id": i} for i in range(900)]
    firsts = {}
    for row in rows:
        if row["link"] and row["timestamp"]:
            firsts.setdefault((row["sub_category"], row["link"]), (row["timestamp"], areas.get((row["postal_code"] or "")[:2])))

    def fill(times, size=6):
        times = sorted(times)
        return min((b - a for a, b in zip(times, times[size:])), default=None)

    expected = {}
    for sub in "XY":
        own = [v for (s, _), v in firsts.items() if s == sub]
        split = [s for state in {v[1] for v in own} if (s := fill([t for t, of in own if of == state])) is not None]
        expected[sub] = (len(own), fill([t for t, _ in own]), min(split, default=None))
    plan = coverage.category_split_plan(
        listings_table(spark, rows), spark.createDataFrame([(p, "", s) for p, s in areas.items()], "prefix string, area string, state string"),
        max_pages=2, page_size=3, crawl_interval=expected["X"][1] + 1).collect()
    assert {r.sub_category: tuple(r)[1:4] for r in plan} == expected
    assert {r.sub_category: r.needs_split for r in plan} == {"X": True, "Y": expected["Y"][1] <= expected["X"][1]}


def test_replay_with_a_runs_own_limits_keeps_what_the_run_kept(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = f"{data_dir}/{folder}"
        runs = tables.read_runs(spark, root)
        job = ArchiveRun(tables.read_pages(spark, root), runs)
        for run in job.lane_pages.join(runs, F.col("crawl_timestamp") == F.col("start_timestamp")).select(*runs.columns).distinct().collect():
            loose = (None, None, None, None)
            options = [tuple(run[c] for c in truncate.LIMITS), loose, (1, None, None, None), (2, None, None, None), (None, 3, None, None)]
            found = {r.option_set: r for r in truncate.replay_options(job.lane_pages, options).where(F.col("crawl_timestamp") == run.start_timestamp).collect()}
            kept = job.kept.where(F.col("crawl_timestamp") == run.start_timestamp)
            assert found[1].n_pages == kept.select("lane_url", "page_no").distinct().count()
            assert found[1].n_links == kept.where("card.href IS NOT NULL").select("card.href").distinct().count()
            assert found[3].n_pages <= found[4].n_pages <= found[2].n_pages
            assert found[3].n_links <= found[4].n_links <= found[2].n_links <= found[2].n_links_all


def _one_lane(spark, pages):
    """A run whose only lane has the given pages, as lists of listing ids; each links to the next."""
    lane = f"{SITE}/tische/c1"
    urls = [lane, *(f"{SITE}/tische/seite:{i}/c1" for i in range(2, len(pages) + 1))]
    rows = [(1, f"{SITE}/kategorien", "catalog", T, T, None, None, catalogue({"Haus": [("Tische", 7)]}))]
    for i, (url, ids) in enumerate(zip(urls, pages)):
        following = urls[i + 1].removeprefix(SITE) if i + 1 < len(pages) else None
        rows.append((i + 2, url, "results", T, T + 10 * (i + 1), lane, i + 1, result_page(ids, following)))
    return rows


def test_replay_counts_pages_and_lost_links(spark):
    job = ArchiveRun(pages_table(spark, _one_lane(spark, [[1, 2], [2, 3], [4], []])), runs_table(spark, T))
    options = [(None, None, None, None), (2, None, None, None), (None, 1, None, None), (None, None, None, 15)]
    found = sorted(map(tuple, truncate.replay_options(job.lane_pages, options).collect()))
    assert found == [(1, T, 4, 4, 4, 0.0), (2, T, 2, 3, 4, 0.25), (3, T, 1, 1, 4, 0.75), (4, T, 2, 3, 4, 0.25)]


def test_replay_sorts_lanes_once(spark, capsys):
    job = ArchiveRun(pages_table(spark, _one_lane(spark, [[1, 2], [3]])), runs_table(spark, T))
    truncate.replay_options(job.lane_pages).explain()
    assert "Window" not in capsys.readouterr().out


def test_replay_of_a_run_without_listings(spark):
    job = ArchiveRun(pages_table(spark, _one_lane(spark, [[]])), runs_table(spark, T))
    assert [tuple(r) for r in truncate.replay_options(job.lane_pages, [(1, None, None, None)]).collect()] == [(1, T, 1, 0, 0, None)]


@pytest.mark.parametrize("missing", [None, 2])
def test_unrecorded_pages_behind_a_missing_one_are_in_no_lane(spark, missing):
    rows = _one_lane(spark, [[1], [2], [3], [4]])
    # Pages 1 and 3 have their lane recorded, pages 2 and 4 don't; one of them isn't archived.
    rows = [(*r[:5], None, None, r[7]) if r[6] in (2, 4) else r for r in rows if missing is None or r[6] != missing]
    job = ArchiveRun(pages_table(spark, rows), runs_table(spark, T))
    placed = {r.fetch_id: r.page_no for r in job.card_lanes.collect()}
    assert placed == ({2: 1, 3: 2, 4: 3, 5: 4} if missing is None else {2: 1, 4: 3})
    chained = {r.fetch_id for r in job.chained.collect()}
    assert set(placed) - chained == ({4} if missing else set())


def test_block_onset(spark):
    page = lambda fetch, run, url, at, ids: (fetch, url, "results", run, at, None, None, result_page(ids))
    rows = [page(1, T, "a", T + 10, [1]), page(2, T, "b", T + 20, [1]), page(3, T, "c", T + 40, []), page(4, T, "d", T + 40, [2]), page(5, T, "e", T + 50, []),
            # Stored again: the first copy counts.
            page(6, T, "a", T + 5, []),
            page(7, T + 100, "a", T + 110, [1]), page(8, T + 200, "a", T + 200, []),
            (9, "k", "catalog", T + 300, T + 300, None, None, catalogue({}))]
    index = extract.index_pages(extract.parse_pages(pages_table(spark, rows)))
    found = {r.crawl_timestamp - T: tuple(r)[1:] for r in stats.block_onset(index).collect()}
    assert found == {0: (5, 2, T + 40, 2, 0.05, 2 / 3), 100: (1, 0, None, 1, None, None), 200: (1, 1, T + 200, 0, None, 1.0)}


def test_slots_do_not_change_the_shortest_fill(spark, monkeypatch):
    times = spark.createDataFrame([(None, t) for t in (5, 10, 3600, 3601, 3602, 90_000)], "g string, posted long")
    results = []
    for slot, size in itertools.product((1, 3600, 10**9), (1, 3, 6)):
        monkeypatch.setattr(coverage, "SLOT_SECONDS", slot)
        results.append((size, *coverage.shortest_fill(times, ["g"], size).first()[1:]))
    assert set(results) == {(1, 6, 1), (3, 6, 3592), (6, 6, None)}


def _visits(posted, adaptive, page_size=2, max_pages=3):
    """Second by second: what each schedule sees of the given posting times."""
    visits = pages = lost = 0
    interval, now, new = 10, min(posted), 0
    due = now + interval
    while True:
        new += posted.count(now)
        if now == due:
            opened = next((p for p in range(1, max_pages) if p * page_size >= new), max_pages)
            visits, pages, lost, new = visits + 1, pages + opened, lost + max(0, new - page_size * max_pages), 0
            if now >= max(posted):
                return visits, pages, lost
            if adaptive:
                interval = min(interval * 2, 40) if opened == 1 else max(interval // 2, 3)
            due += interval
        now += 1


def test_schedules_match_a_walk_through_time(spark):
    draw = random.Random(8)
    lanes = {lane: [T + int(draw.betavariate(2, 5) * 500) for _ in range(n)] for lane, n in {"A": 150, "B": 20, "C": 1}.items()}
    rows = [{"lane_url": lane, "link": f"{lane}{i}", "timestamp": t} for lane, times in lanes.items() for i, t in enumerate(times)]
    later = [row | {"timestamp": row["timestamp"] + 50} for row in rows[::3]]
    odd = [{"lane_url": "A", "link": None, "timestamp": T}, {"lane_url": "A", "link": "x", "timestamp": 0}, {"lane_url": "D", "link": "x"}]
    schedule = coverage.Schedule(first_interval=10, shortest=3, longest=40, page_size=2, max_pages=3)
    found = {r.lane_url: tuple(r)[1:] for r in coverage.adaptive_crawl_schedule(listings_table(spark, rows + later + odd), schedule).collect()}
    assert found == {lane: (len(times), *_visits(times, True), *_visits(times, False)) for lane, times in lanes.items()}
    assert found["A"][3] or found["A"][6]


def test_complete_listings_join_both_kinds_of_runs(spark):
    pages = [*_one_lane(spark, [[1, 2], [2, 3]])]
    # The same pages again for a run that stored its listings: they must not count.
    pages += [(r[0] + 100, r[1], r[2], T + 50, T + 50, *r[5:]) for r in pages]
    day = dt.date(2021, 12, 29)
    stored = [{"id": i, "crawl_timestamp": T + 50, "crawl_date": day, "link": link, "sub_category": sub, "fetched_at": T + 60}
              for i, (link, sub) in enumerate([(f"{SITE}/ad/2", "Tische"), (f"{SITE}/ad/2", "Stühle"), (f"{SITE}/ad/9", "Tische"), (f"{SITE}/ad/9", "Tische"), (None, "Tische")])]
    table = listings_table(spark, stored)
    found = complete_listings(pages_table(spark, pages), runs_table(spark, T, T + 50), table)
    assert sorted((r.source, r.source_id, r.card_pos or 0) for r in found.collect()) == [
        ("archive", 2, 1), ("archive", 2, 2), ("archive", 3, 2), ("store", 1, 0), ("store", 2, 0), ("store", 4, 0)]
    alone = complete_listings(pages_table(spark, pages).limit(0), runs_table(spark, T), table)
    assert {r.id for r in alone.collect()} == {r.id for r in dedup_listings(table).collect()}
