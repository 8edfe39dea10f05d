-- Daily distinct listings per postal region and category, with area and state.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1), r AS (
  SELECT *, CASE WHEN length(postal_code) >= 2 THEN substr(postal_code, 1, 2) END AS region FROM d
)
SELECT r.region, p.area, p.state, r.main_category, r.sub_category, count(*) AS n_listings
FROM r LEFT JOIN postal_areas p ON p.prefix = r.region
GROUP BY ALL
