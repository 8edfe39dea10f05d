"""Cleaning of raw card values into typed listing columns, all as built-in expressions.

Each ``*_cols`` function returns named columns so one ``select`` can apply every rule in a
single codegen stage; the DataFrame functions wrap them for use on their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrail import LOCAL_TZ, SITE_ORIGIN
from adtrail.functions.text import digits, local_date, local_epoch, ustrip

KEY = ["fetch_id", "card_pos"]


def price_cols(text: Column) -> dict:
    """``price``: NULL for NULL or empty text, 0 for "zu verschenken" in any case, else the
    text's digits (so ``1.250 € VB`` and ``12,50 €`` are both 1250). ``negotiable``: the text
    contains "vb" in any case; never NULL."""
    lower = F.lower(text)
    price = (
        F.when(text.isNull() | (text == ""), F.lit(None).cast("long"))
        .when(lower.contains("zu verschenken"), F.lit(0).cast("long"))
        .otherwise(digits(text))
    )
    negotiable = F.coalesce(lower.contains("vb"), F.lit(False))
    return {"price": price, "negotiable": negotiable}


def clean_prices(cards: DataFrame) -> DataFrame:
    c = price_cols(F.col("price_text"))
    return cards.select(*KEY, c["price"].alias("price"), c["negotiable"].alias("negotiable"))


def posted_cols(text: Column, fetched_at: Column, tz: str = LOCAL_TZ) -> dict:
    """Epoch seconds of a posting date such as ``Heute, 14:34``, ``Gestern, 23:59`` or
    ``28.12.2021``. "Today" and "yesterday" are calendar days of the local date of the fetch.
    Blank text is no date and no error; anything unreadable is NULL with an error flag."""
    t = ustrip(F.lower(text))
    blank = t.isNull() | (t == "")
    relative = t.startswith("heute") | t.startswith("gestern")
    d = F.regexp_replace(t, r"[^0-9]", "")
    n = F.when(F.length(d) >= 3, d.try_cast("long"))
    hour = F.floor(n / 100)
    minute = n % 100
    valid_clock = n.isNotNull() & (hour <= 23) & (minute <= 59)
    day = F.date_sub(local_date(fetched_at, tz), F.when(t.startswith("gestern"), 1).otherwise(0))
    relative_ts = F.when(valid_clock, local_epoch(day, hour * 3600 + minute * 60, tz))
    absolute_ts = local_epoch(F.try_to_timestamp(t, F.lit("d.M.yyyy")).cast("date"), tz=tz)
    ts = F.when(blank, F.lit(None).cast("long")).when(relative, relative_ts).otherwise(absolute_ts)
    error = ~blank & ts.isNull()
    return {"timestamp": ts, "posted_error": error}


def resolve_posted_times(cards: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    c = posted_cols(F.col("posted_text"), F.col("fetched_at"), tz)
    return cards.select(*KEY, c["timestamp"].alias("timestamp"), c["posted_error"].alias("posted_error"))


def text_cols(location: Column, description: Column) -> dict:
    """Postal code: the location's ASCII digits joined (empty when none, leading zeros kept).
    Description: one trailing ``...`` removed; a Unicode ellipsis or a final newline keeps it."""
    return {
        "postal_code": F.regexp_replace(location, r"[^0-9]", ""),
        "description": F.regexp_replace(description, r"\.\.\.\z", ""),
    }


def _errors(pairs: list) -> Column:
    """Names of the fields whose flag is true, in the given order."""
    return F.filter(
        F.array(*[F.when(flag, F.lit(name)) for name, flag in pairs]), lambda x: x.isNotNull()
    )


def clean_listing_text(cards: DataFrame) -> DataFrame:
    c = text_cols(F.col("location_text"), F.col("description"))
    errors = _errors([
        ("postal_code", F.col("location_text").isNull()),
        ("description", F.col("description").isNull()),
    ])
    return cards.select(
        *KEY, c["postal_code"].alias("postal_code"), c["description"].alias("description"),
        errors.alias("errors"),
    )


def flag_cols(tags: Column) -> dict:
    """Tags lower-cased (order and white space kept, marker tags kept); ``sendable`` when a
    tag equals "versand möglich", ``offer`` unless a tag equals "gesuch"."""
    lowered = F.transform(F.coalesce(tags, F.array().cast("array<string>")), lambda x: F.lower(x))
    return {
        "tags": lowered,
        "sendable": F.array_contains(lowered, "versand möglich"),
        "offer": ~F.array_contains(lowered, "gesuch"),
    }


def derive_listing_flags(cards: DataFrame) -> DataFrame:
    c = flag_cols(F.col("tags"))
    return cards.select(
        *KEY, c["tags"].alias("tags"), c["sendable"].alias("sendable"), c["offer"].alias("offer"),
        F.coalesce(F.col("top_ad"), F.lit(False)).alias("top_ad"),
        F.coalesce(F.col("highlight_ad"), F.lit(False)).alias("highlight_ad"),
    )


def link_cols(href: Column, shop_href: Column, base_url: str = SITE_ORIGIN) -> dict:
    """Listing and shop links prefixed with the origin as they are; an empty or missing shop
    link gives NULL, a missing listing link NULL with an error flag."""
    return {
        "link": F.concat(F.lit(base_url), href),
        "pro_shop_link": F.concat(F.lit(base_url), F.nullif(shop_href, F.lit(""))),
        "link_error": href.isNull(),
    }


def absolutize_links(cards: DataFrame, base_url: str = SITE_ORIGIN) -> DataFrame:
    c = link_cols(F.col("href"), F.col("shop_href"), base_url)
    return cards.select(*KEY, c["link"].alias("link"), c["pro_shop_link"].alias("pro_shop_link"),
                        c["link_error"].alias("link_error"))


def normalize_listings(cards: DataFrame, base_url: str = SITE_ORIGIN, tz: str = LOCAL_TZ) -> DataFrame:
    """The typed listing row of every card that has lane context (``attach_lane_context``
    output joined to the raw cards), with ``crawl_date`` and the fields in error."""
    p = price_cols(F.col("price_text"))
    t = posted_cols(F.col("posted_text"), F.col("fetched_at"), tz)
    x = text_cols(F.col("location_text"), F.col("description"))
    f = flag_cols(F.col("tags"))
    lk = link_cols(F.col("href"), F.col("shop_href"), base_url)
    errors = _errors([
        ("postal_code", F.col("location_text").isNull()),
        ("timestamp", t["posted_error"]),
        ("description", F.col("description").isNull()),
        ("link", lk["link_error"]),
    ])
    return cards.select(
        "fetch_id",
        F.col("name"),
        p["price"].alias("price"),
        p["negotiable"].alias("negotiable"),
        x["postal_code"].alias("postal_code"),
        t["timestamp"].alias("timestamp"),
        x["description"].alias("description"),
        f["sendable"].alias("sendable"),
        f["offer"].alias("offer"),
        f["tags"].alias("tags"),
        "main_category",
        "sub_category",
        "is_business_ad",
        "image_link",
        lk["pro_shop_link"].alias("pro_shop_link"),
        F.coalesce(F.col("top_ad"), F.lit(False)).alias("top_ad"),
        F.coalesce(F.col("highlight_ad"), F.lit(False)).alias("highlight_ad"),
        lk["link"].alias("link"),
        "crawl_timestamp",
        local_date(F.col("crawl_timestamp"), tz).alias("crawl_date"),
        "fetched_at",
        "lane_url",
        "lane_ord",
        "page_no",
        "card_pos",
        errors.alias("errors"),
    )
