-- Runs grouped into sessions split by start gaps over 5400 seconds.
WITH g AS (
  SELECT *, CASE WHEN start_timestamp - lag(start_timestamp) OVER (ORDER BY start_timestamp) <= 5400 THEN 0 ELSE 1 END AS new
  FROM crawl_runs
), s AS (SELECT *, sum(new) OVER (ORDER BY start_timestamp ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT min(start_timestamp) AS session_start, max(start_timestamp) AS session_end, count(*) AS n_runs,
       count(*) FILTER (WHERE end_timestamp IS NULL) AS n_crashed
FROM s GROUP BY session
