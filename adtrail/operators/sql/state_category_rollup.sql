-- Daily distinct listings by state and main category with state subtotals and a grand total.
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1), s AS (
  SELECT d.*, p.state FROM d LEFT JOIN postal_areas p
    ON p.prefix = CASE WHEN length(d.postal_code) >= 2 THEN substr(d.postal_code, 1, 2) END
)
SELECT CASE grouping(state, main_category) WHEN 0 THEN 'detail' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, main_category, count(*) AS n
FROM s GROUP BY ROLLUP (state, main_category)
