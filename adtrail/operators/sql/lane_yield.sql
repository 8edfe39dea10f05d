-- First sightings of the day per page visited, per run and lane, and whether the page limit was reached.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) = 1 AS is_first
  FROM articles
), l AS (
  SELECT crawl_timestamp, lane_url, max(page_no)::BIGINT AS n_pages, count(*) FILTER (WHERE is_first) AS n_new
  FROM f GROUP BY crawl_timestamp, lane_url
)
SELECT l.crawl_timestamp, l.lane_url, n_pages, n_new,
       CASE WHEN n_pages <> 0 THEN n_new / n_pages END AS yield,
       coalesce(n_pages >= r.max_pages, false) AS hit_page_limit
FROM l LEFT JOIN crawl_runs r ON r.start_timestamp = l.crawl_timestamp
