-- Per lane, the upload rate of new dated links and the revisit interval that fills one page.
SELECT lane_url, count(DISTINCT link) FILTER (WHERE link IS NOT NULL AND timestamp > 0) AS n_new,
  CASE WHEN max(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0) - min(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0) <> 0
       THEN count(DISTINCT link) FILTER (WHERE link IS NOT NULL AND timestamp > 0)
            / (max(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0) - min(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0)) END AS rate,
  25.0 / nullif(CASE WHEN max(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0) - min(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0) <> 0
       THEN count(DISTINCT link) FILTER (WHERE link IS NOT NULL AND timestamp > 0)
            / (max(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0) - min(timestamp) FILTER (WHERE link IS NOT NULL AND timestamp > 0)) END, 0) AS revisit_seconds
FROM articles GROUP BY lane_url
