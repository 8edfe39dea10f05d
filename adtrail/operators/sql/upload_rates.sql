-- Distinct links per hour window of posting time (dated, non-top rows) and the page delay that keeps up.
SELECT (floor(timestamp / 3600) * 3600)::BIGINT AS window_start, count(DISTINCT link) AS n_new,
       count(DISTINCT link) / 3600.0 AS rate,
       CASE WHEN count(DISTINCT link) > 0 THEN 25.0 / (count(DISTINCT link) / 3600.0) END AS max_delay
FROM articles WHERE timestamp > 0 AND NOT top_ad
GROUP BY 1
