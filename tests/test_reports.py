"""Reports that stay empty on calm tables, on made-up listings with known answers."""

import datetime as dt

from adtrail.operators import analytics
from tests.archives import listings_table


def test_price_changes_between_and_within_runs(spark):
    sightings = [("a", 1, 1, 100), ("a", 1, 2, 100), ("a", 2, 1, 90), ("a", 2, 2, None), ("a", 2, 3, 80), ("a", 3, 1, 80), ("a", 4, 1, 100),
                 ("b", 1, 1, None), ("b", 2, 1, 5), ("b", 3, 1, 0), (None, 1, 1, 1), (None, 2, 1, 2)]
    listings = listings_table(spark, [{"link": link, "crawl_timestamp": run, "card_pos": pos, "price": price} for link, run, pos, price in sightings])
    found = sorted((r.link, r.crawl_timestamp, r.old_price, r.new_price) for r in analytics.price_changes(listings).collect())
    assert found == [("a", 2, 90, 80), ("a", 2, 100, 90), ("a", 4, 80, 100), ("b", 3, 5, 0)]


def test_volume_anomalies_need_seven_days_before(spark):
    start, rows = dt.date(2026, 10, 1), []
    # Links a day: a leap on the 8th day, a drop on the 9th that the leap hides, and a leap on the 2nd.
    for category, counts in {"X": [4, 6, 4, 6, 4, 6, 4, 12, 1], "Y": [1, 50, 1], "Z": [3] * 9}.items():
        for day, n in enumerate(counts):
            rows += [{"crawl_date": start + dt.timedelta(day), "sub_category": category, "link": str(i)} for i in range(n)] * 2
    found = analytics.category_volume_anomalies(listings_table(spark, rows)).collect()
    assert [(r.sub_category, r.crawl_date.day, r.n_links, round(r.mean7, 3), round(r.z, 3)) for r in found] == [("X", 8, 12, 4.857, 7.217)]
