-- Price changes between consecutive priced sightings of a link.
SELECT link, crawl_timestamp, old_price, new_price FROM (
  SELECT link, crawl_timestamp, lag(price) OVER (PARTITION BY link ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS old_price, price AS new_price
  FROM articles WHERE link IS NOT NULL AND price IS NOT NULL
) WHERE old_price IS NOT NULL AND old_price <> new_price
