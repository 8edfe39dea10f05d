-- Ten most expensive links per sub-category at their latest priced sighting.
WITH o AS (SELECT *, row_number() OVER (ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS pos FROM articles WHERE link IS NOT NULL AND price IS NOT NULL),
l AS (SELECT link, arg_max_null(sub_category, pos) AS sub_category, arg_max_null(price, pos) AS price FROM o GROUP BY link)
SELECT sub_category, rank, link, price FROM (
  SELECT *, row_number() OVER (PARTITION BY sub_category ORDER BY price DESC, link) AS rank FROM l
) WHERE rank <= 10
