"""Explicit schemas of the stored tables, so reads never infer types."""

from pyspark.sql import types as T

RUNS = T.StructType([
    T.StructField("start_timestamp", T.LongType()),
    T.StructField("end_timestamp", T.LongType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("max_articles", T.IntegerType()),
    T.StructField("max_age", T.LongType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("separate_business_ads", T.BooleanType()),
    T.StructField("max_runtime", T.LongType()),
])

PAGES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("crawl_timestamp", T.LongType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("lane_url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
])

LISTINGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("negotiable", T.BooleanType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("description", T.StringType()),
    T.StructField("sendable", T.BooleanType()),
    T.StructField("offer", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("main_category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("is_business_ad", T.BooleanType()),
    T.StructField("image_link", T.StringType()),
    T.StructField("pro_shop_link", T.StringType()),
    T.StructField("top_ad", T.BooleanType()),
    T.StructField("highlight_ad", T.BooleanType()),
    T.StructField("link", T.StringType()),
    T.StructField("crawl_timestamp", T.LongType()),
    T.StructField("crawl_date", T.DateType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("lane_url", T.StringType()),
    T.StructField("lane_ord", T.IntegerType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("errors", T.ArrayType(T.StringType())),
    T.StructField("landed_at", T.TimestampType()),
])

LISTING_TEXTS = T.StructType([
    T.StructField("sighting_id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price", T.LongType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("main_category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("is_business_ad", T.BooleanType()),
    T.StructField("seen_at", T.LongType()),
])

CATEGORIES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("cat_pos", T.IntegerType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("n_articles", T.LongType()),
    T.StructField("parent", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("crawl_date", T.DateType()),
])
"""Stored category table: one row per category element of a run's catalogue."""

CRAWL_RECORDS = T.StructType([
    T.StructField("record", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    *[f for f in CATEGORIES.fields if f.name not in ("fetch_id", *LISTINGS.fieldNames())],
    *LISTINGS.fields,
])
"""Everything that one crawl yields: categories and listings, told apart by ``record``."""

LANE_STATS = T.StructType([
    T.StructField("crawl_timestamp", T.LongType()),
    T.StructField("lane_ord", T.IntegerType()),
    T.StructField("lane_url", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("is_business_ad", T.BooleanType()),
    T.StructField("category_label", T.StringType()),
    T.StructField("n_pages", T.LongType()),
    T.StructField("n_articles", T.LongType()),
    T.StructField("abortion_reason", T.StringType()),
    T.StructField("start_timestamp", T.LongType()),
    T.StructField("duration", T.LongType()),
    T.StructField("crawl_date", T.DateType()),
])
"""Stored lane statistics: one row per lane of a run, with its crawl day."""

POSTAL_AREAS = T.StructType([
    T.StructField("prefix", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("state", T.StringType()),
])

CARD = T.StructType([
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("href", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price_text", T.StringType()),
    T.StructField("location_text", T.StringType()),
    T.StructField("posted_text", T.StringType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("image_link", T.StringType()),
    T.StructField("shop_href", T.StringType()),
    T.StructField("top_ad", T.BooleanType()),
    T.StructField("highlight_ad", T.BooleanType()),
])

CATEGORY = T.StructType([
    T.StructField("cat_pos", T.IntegerType()),
    T.StructField("is_main", T.BooleanType()),
    T.StructField("name", T.StringType()),
    T.StructField("count_text", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("href", T.StringType()),
])

PARSED_PAGE = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("crawl_timestamp", T.LongType()),
    T.StructField("fetched_at", T.LongType()),
    T.StructField("lane_url", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("n_cards", T.IntegerType()),
    T.StructField("next_href", T.StringType()),
    T.StructField("cards", T.ArrayType(CARD)),
    T.StructField("categories", T.ArrayType(CATEGORY)),
])

ARRIVAL_ORDER = ["crawl_timestamp", "fetched_at", "lane_ord", "page_no", "card_pos", "landed_at", "id"]
"""Order in which stored rows arrived: run, fetch time, lane, page, card; landing time and
storage id break ties."""
