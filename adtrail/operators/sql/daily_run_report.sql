-- Runs started after local midnight of the first run's day, with local start time.
WITH d AS (
  SELECT min((to_timestamp(start_timestamp) AT TIME ZONE 'Europe/Berlin')::DATE) AS day FROM crawl_runs
)
SELECT start_timestamp,
       strftime(to_timestamp(start_timestamp) AT TIME ZONE 'Europe/Berlin', '%H:%M:%S') AS start_time,
       end_timestamp - start_timestamp AS duration, max_pages, max_age
FROM crawl_runs, d
WHERE start_timestamp > epoch(d.day::TIMESTAMP AT TIME ZONE 'Europe/Berlin')
