-- Rows per crawl day, rows stored over an hour after their fetch, and the largest delay.
SELECT crawl_date, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch(landed_at)::BIGINT - fetched_at > 3600) AS n_late,
       max(epoch(landed_at)::BIGINT - fetched_at) AS max_lag
FROM articles GROUP BY crawl_date
