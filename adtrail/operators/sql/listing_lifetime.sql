-- First and last run, distinct runs and days, rows and first sub-category per link.
WITH o AS (SELECT *, row_number() OVER (ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS pos FROM articles WHERE link IS NOT NULL)
SELECT link, min(crawl_timestamp) AS first_seen, max(crawl_timestamp) AS last_seen,
       count(DISTINCT crawl_timestamp) AS n_runs, count(DISTINCT crawl_date) AS n_days,
       count(*) AS n_rows, arg_min_null(sub_category, pos) AS sub_category
FROM o GROUP BY link
