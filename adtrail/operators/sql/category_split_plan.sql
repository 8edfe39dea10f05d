WITH firsts AS (
  SELECT sub_category, timestamp AS posted, state
  FROM articles LEFT JOIN postal_areas ON prefix = left(postal_code, 2)
  WHERE link IS NOT NULL AND timestamp > 0
  QUALIFY row_number() OVER (
    PARTITION BY sub_category, link
    ORDER BY crawl_timestamp, fetched_at, lane_ord, page_no, card_pos, landed_at, id) = 1),
fills AS (
  SELECT sub_category, state,
         lead(posted, 1250) OVER (PARTITION BY sub_category ORDER BY posted) - posted AS whole,
         lead(posted, 1250) OVER (PARTITION BY sub_category, state ORDER BY posted) - posted AS split
  FROM firsts)
SELECT sub_category, count(*) AS n_listings, min(whole) AS safe_seconds, min(split) AS split_safe_seconds,
       coalesce(min(whole) < 3600, false) AS needs_split
FROM fills GROUP BY sub_category
