"""Reusable column expressions. All run in the JVM inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ


def digits(col: Column) -> Column:
    """All ASCII digits of the text joined and read as a 64-bit integer; NULL when there are
    none or the number overflows."""
    d = F.regexp_replace(col, r"[^0-9]", "")
    return F.when(d != "", d.try_cast("long"))


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (``trim`` only removes blanks)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+\z", "")


# Local times are seconds since 1970 on the local clock, not timestamps: casts and functions of
# timestamps follow the session's zone, which need not be UTC.

DAY = 86_400


def local_seconds(epoch_seconds: Column, tz: str = LOCAL_TZ) -> Column:
    """What the local clock shows at an instant, as seconds since 1970-01-01 00:00 on that clock."""
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch_seconds), tz))


def local_epoch(day: Column, seconds: Column | int = 0, tz: str = LOCAL_TZ) -> Column:
    """Epoch seconds of the instant when the local clock shows ``seconds`` after midnight of ``day``."""
    return F.unix_seconds(F.to_utc_timestamp(F.timestamp_seconds(F.unix_date(day).cast("long") * DAY + seconds), tz))


def local_date(epoch_seconds: Column, tz: str = LOCAL_TZ) -> Column:
    """Local calendar date of an epoch-seconds column."""
    return F.date_from_unix_date(F.floor(local_seconds(epoch_seconds, tz) / DAY).cast("int"))


def local_hour(epoch_seconds: Column, tz: str = LOCAL_TZ) -> Column:
    """Local hour of the day, 0 to 23."""
    return F.floor(F.pmod(local_seconds(epoch_seconds, tz), F.lit(DAY)) / 3600).cast("int")


def local_clock(epoch_seconds: Column, tz: str = LOCAL_TZ) -> Column:
    """Local time of day as ``HH:mm:ss``."""
    past = F.pmod(local_seconds(epoch_seconds, tz), F.lit(DAY))
    parts = (F.floor(past / 3600), F.floor(past / 60) % 60, past % 60)
    two = [F.lpad(p.cast("string"), 2, "0") for p in parts]
    return F.concat(two[0], F.lit(":"), two[1], F.lit(":"), two[2])


def lane_label(sub_category: Column, is_business_ad: Column) -> Column:
    """Sub-category followed by the seller type, as the run summaries name lanes."""
    suffix = (
        F.when(is_business_ad, F.lit(" (gewerblich)"))
        .when(~is_business_ad, F.lit(" (privat)"))
        .otherwise(F.lit(" (all)"))
    )
    return F.concat(sub_category, suffix)


def arrival_order(*cols: str) -> list:
    """Sort columns of the arrival order, NULLs first as they sort first in ascending order."""
    from adtrail.schemas import ARRIVAL_ORDER

    return [F.col(c).asc_nulls_first() for c in (cols or ARRIVAL_ORDER)]
