-- First stored row per crawl day, link and sub-category in arrival order.
SELECT id, crawl_date, link, sub_category, crawl_timestamp, name, price
FROM (
  SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn
  FROM articles
) WHERE rn = 1
