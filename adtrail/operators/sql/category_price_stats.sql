-- Price statistics per sub-category over daily distinct listings.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1)
SELECT sub_category, count(*) AS n, count(price) AS n_priced, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS mean_price,
       CASE WHEN count(price) > 0 THEN count(*) FILTER (WHERE price = 0) / count(price) END AS share_free,
       count(*) FILTER (WHERE negotiable) / count(*) AS share_negotiable
FROM d GROUP BY sub_category
