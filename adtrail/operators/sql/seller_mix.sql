-- Business, private and unsplit daily distinct listings per category and day.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1)
SELECT crawl_date, main_category, sub_category,
       count(*) FILTER (WHERE is_business_ad) AS n_business,
       count(*) FILTER (WHERE NOT is_business_ad) AS n_private,
       count(*) FILTER (WHERE is_business_ad IS NULL) AS n_unsplit,
       CASE WHEN count(*) FILTER (WHERE is_business_ad IS NOT NULL) > 0 THEN
         count(*) FILTER (WHERE is_business_ad) / count(*) FILTER (WHERE is_business_ad IS NOT NULL) END AS business_share
FROM d GROUP BY ALL
