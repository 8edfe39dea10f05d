-- Gaps between consecutive run starts longer than six hours.
SELECT gap_start, gap_end, gap_end - gap_start AS gap FROM (
  SELECT lag(start_timestamp) OVER (ORDER BY start_timestamp) AS gap_start, start_timestamp AS gap_end FROM crawl_runs
) WHERE gap_end - gap_start > 21600
