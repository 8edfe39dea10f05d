-- Position of each row within its crawl day in arrival order.
SELECT id, crawl_date, row_number() OVER (PARTITION BY crawl_date ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS day_seq
FROM articles
