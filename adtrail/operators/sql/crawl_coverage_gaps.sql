WITH seen AS (
  SELECT lane_url, crawl_timestamp, min(timestamp) FILTER (timestamp > 0) AS oldest_posted, max(page_no) AS pages
  FROM articles GROUP BY ALL),
ordered AS (
  SELECT *, lag(crawl_timestamp) OVER (PARTITION BY lane_url ORDER BY crawl_timestamp) AS prev_crawl_timestamp FROM seen)
SELECT lane_url, crawl_timestamp, prev_crawl_timestamp, oldest_posted,
       oldest_posted <= prev_crawl_timestamp AS reached_back,
       CASE WHEN oldest_posted <= prev_crawl_timestamp THEN 0 ELSE oldest_posted - prev_crawl_timestamp END AS gap_seconds,
       coalesce(pages >= max_pages, false) AS hit_page_limit
FROM ordered LEFT JOIN crawl_runs ON start_timestamp = crawl_timestamp
