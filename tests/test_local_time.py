"""Local times are the same whatever the session's zone, through the end of summer time too."""

import pytest
from pyspark.sql import functions as F

from adtrail.functions import text
from adtrail.operators.clean import posted_cols

# 2026-10-25 in Berlin: midnight, 02:30 in summer time, 02:30 an hour later, 23:59:59.
INSTANTS = [1792879200, 1792888200, 1792891800, 1792969199]


@pytest.fixture(params=["UTC", "Europe/Berlin", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_clock_and_date(spark, zone):
    at = F.col("at")
    rows = spark.createDataFrame([(x,) for x in INSTANTS], "at long").select(
        text.local_date(at).cast("string"), text.local_hour(at), text.local_clock(at), text.local_epoch(text.local_date(at))).collect()
    assert [tuple(r) for r in rows] == [
        ("2026-10-25", 0, "00:00:00", INSTANTS[0]), ("2026-10-25", 2, "02:30:00", INSTANTS[0]),
        ("2026-10-25", 2, "02:30:00", INSTANTS[0]), ("2026-10-25", 23, "23:59:59", INSTANTS[0])]


def test_posted_times(spark, zone):
    # Made-up card texts.
    rows = spark.createDataFrame([("Heute, 23:10", INSTANTS[3]), ("Gestern, 12:00", INSTANTS[3]), ("25.10.2026", INSTANTS[3])], "t string, at long")
    found = [r[0] for r in rows.select(posted_cols(F.col("t"), F.col("at"))["timestamp"]).collect()]
    assert found == [INSTANTS[3] - 49 * 60 - 59, INSTANTS[0] - 12 * 3600, INSTANTS[0]]
