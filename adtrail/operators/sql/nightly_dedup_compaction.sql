-- The latest crawl day without repeats of link and sub-category.
SELECT id, crawl_date, link, sub_category, name, price, crawl_timestamp FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1)
WHERE crawl_date = (SELECT max(crawl_date) FROM articles)
