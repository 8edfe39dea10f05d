"""Cleaning rules over raw card values, as Spark expressions."""

import pytest
from pyspark.sql import functions as F

from adtrail.operators import clean

T_FETCH = 1640785800  # 2021-12-29 14:50 in Berlin


def _cards(spark, rows, schema):
    return spark.createDataFrame(rows, schema).withColumn("fetch_id", F.lit(1).cast("long"))


@pytest.mark.parametrize("text,price,negotiable", [
    ("1.250 € VB", 1250, True),
    ("VB", None, True),
    ("Zu verschenken", 0, False),
    ("007 €", 7, False),
    ("12,50 €", 1250, False),
    ("", None, False),
    (None, None, False),
    ("99999999999999999999 €", None, False),
])
def test_prices(spark, text, price, negotiable):
    df = _cards(spark, [(1, text)], "card_pos int, price_text string")
    row = clean.clean_prices(df).first()
    assert (row.price, row.negotiable) == (price, negotiable)


@pytest.mark.parametrize("text,fetched,expected,error", [
    ("Heute, 14:34", T_FETCH, 1640784840, False),
    ("Heute, 00:05", T_FETCH, 1640732700, False),
    ("  Gestern, 23:59  ", T_FETCH, 1640732340, False),
    ("28.12.2021", T_FETCH, 1640646000, False),
    ("1.2.2021", T_FETCH, 1612134000, False),
    ("\n", T_FETCH, None, False),
    (None, T_FETCH, None, False),
    ("Gestern, 23:59", 1640991900, 1640991540, False),
    ("Gestern, 12:00", 1648375200, 1648292400, False),
    ("Heute", T_FETCH, None, True),
    ("Heute, 25:00", T_FETCH, None, True),
    ("Heute, 9:5", T_FETCH, None, True),
    ("31.02.2021", T_FETCH, None, True),
    ("Vorgestern, 10:00", T_FETCH, None, True),
])
def test_posted_times(spark, text, fetched, expected, error):
    df = _cards(spark, [(1, text, fetched)], "card_pos int, posted_text string, fetched_at long")
    row = clean.resolve_posted_times(df).first()
    assert (row.timestamp, row.posted_error) == (expected, error)


def test_autumn_repeated_hour_takes_earlier_instant(spark):
    # 2021-10-31 02:30 happens twice in Berlin; the first (summer time) instant is 00:30 UTC.
    df = _cards(spark, [(1, "Heute, 02:30", 1635660000)], "card_pos int, posted_text string, fetched_at long")
    assert clean.resolve_posted_times(df).first().timestamp == 1635640200


def test_text_rules(spark):
    rows = [(1, "10115 Mitte (5 km)", "a...."), (2, "Berlin", "a…"), (3, None, "a...\n"), (4, "01067", None)]
    df = _cards(spark, rows, "card_pos int, location_text string, description string")
    got = {r.card_pos: (r.postal_code, r.description, r.errors) for r in clean.clean_listing_text(df).collect()}
    assert got == {
        1: ("101155", "a.", []),
        2: ("", "a…", []),
        3: (None, "a...\n", ["postal_code"]),
        4: ("01067", None, ["description"]),
    }


def test_flags(spark):
    rows = [(1, ["Gesuch", "Versand möglich"], False, True), (2, [], True, False),
            (3, [" Gesuch", "VERSAND MÖGLICH"], False, False)]
    df = _cards(spark, rows, "card_pos int, tags array<string>, top_ad boolean, highlight_ad boolean")
    got = {r.card_pos: (r.tags, r.sendable, r.offer, r.top_ad, r.highlight_ad)
           for r in clean.derive_listing_flags(df).collect()}
    assert got == {
        1: (["gesuch", "versand möglich"], True, False, False, True),
        2: ([], False, True, True, False),
        3: ([" gesuch", "versand möglich"], True, True, False, False),
    }


def test_links(spark):
    rows = [(1, "/ad/1", "/pro/7"), (2, None, ""), (3, "/Ad//x", None)]
    df = _cards(spark, rows, "card_pos int, href string, shop_href string")
    got = {r.card_pos: (r.link, r.pro_shop_link, r.link_error) for r in clean.absolutize_links(df).collect()}
    assert got == {
        1: ("https://ads.example/ad/1", "https://ads.example/pro/7", False),
        2: (None, None, True),
        3: ("https://ads.example/Ad//x", None, False),
    }
