-- Rows repeating an earlier row of the same run, lane, page and card position.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY crawl_timestamp, lane_url, page_no, card_pos
                               ORDER BY landed_at NULLS FIRST, id NULLS FIRST) AS rn
  FROM articles
), firsts AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.id, f.id AS original_id,
  (r.name IS NOT DISTINCT FROM f.name AND r.price IS NOT DISTINCT FROM f.price
   AND r.negotiable IS NOT DISTINCT FROM f.negotiable AND r.postal_code IS NOT DISTINCT FROM f.postal_code
   AND r.timestamp IS NOT DISTINCT FROM f.timestamp AND r.description IS NOT DISTINCT FROM f.description
   AND r.sendable IS NOT DISTINCT FROM f.sendable AND r.offer IS NOT DISTINCT FROM f.offer
   AND r.tags IS NOT DISTINCT FROM f.tags AND r.main_category IS NOT DISTINCT FROM f.main_category
   AND r.sub_category IS NOT DISTINCT FROM f.sub_category AND r.is_business_ad IS NOT DISTINCT FROM f.is_business_ad
   AND r.image_link IS NOT DISTINCT FROM f.image_link AND r.pro_shop_link IS NOT DISTINCT FROM f.pro_shop_link
   AND r.top_ad IS NOT DISTINCT FROM f.top_ad AND r.highlight_ad IS NOT DISTINCT FROM f.highlight_ad
   AND r.link IS NOT DISTINCT FROM f.link AND r.crawl_timestamp IS NOT DISTINCT FROM f.crawl_timestamp
   AND r.crawl_date IS NOT DISTINCT FROM f.crawl_date AND r.fetched_at IS NOT DISTINCT FROM f.fetched_at
   AND r.lane_url IS NOT DISTINCT FROM f.lane_url AND r.lane_ord IS NOT DISTINCT FROM f.lane_ord
   AND r.page_no IS NOT DISTINCT FROM f.page_no AND r.card_pos IS NOT DISTINCT FROM f.card_pos
   AND r.errors IS NOT DISTINCT FROM f.errors) AS identical
FROM ranked r JOIN firsts f
  ON r.crawl_timestamp IS NOT DISTINCT FROM f.crawl_timestamp AND r.lane_url IS NOT DISTINCT FROM f.lane_url
 AND r.page_no IS NOT DISTINCT FROM f.page_no AND r.card_pos IS NOT DISTINCT FROM f.card_pos
WHERE r.rn > 1
