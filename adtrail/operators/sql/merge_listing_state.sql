-- Current state per link: sighting span and count, values of the last row in arrival order.
WITH o AS (SELECT *, row_number() OVER (ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS pos FROM articles WHERE link IS NOT NULL)
SELECT link, min(crawl_timestamp) AS first_seen, max(crawl_timestamp) AS last_seen, count(*) AS n_sightings,
       arg_max_null(name, pos) AS name, arg_max_null(price, pos) AS price, arg_max_null(description, pos) AS description,
       arg_max_null(sub_category, pos) AS sub_category, arg_max_null(is_business_ad, pos) AS is_business_ad
FROM o GROUP BY link
