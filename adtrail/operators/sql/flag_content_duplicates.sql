-- Rows after an earlier non-top-ad row with the same content key, and a running count per lane.
WITH flagged AS (
  SELECT id, crawl_timestamp, lane_url, fetched_at, lane_ord, page_no, card_pos, landed_at,
         coalesce(sum(CASE WHEN NOT top_ad THEN 1 ELSE 0 END) OVER (
           PARTITION BY crawl_date, name, timestamp, price, sub_category, postal_code
           ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS is_duplicate
  FROM articles
)
SELECT id, is_duplicate,
       sum(CASE WHEN is_duplicate THEN 1 ELSE 0 END) OVER (
         PARTITION BY crawl_timestamp, lane_url ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS dup_running
FROM flagged
