-- Content keys seen under two or more links, with the first link and the run span.
WITH o AS (SELECT *, row_number() OVER (ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS pos FROM articles WHERE link IS NOT NULL)
SELECT name, price, postal_code, sub_category, timestamp, count(DISTINCT link) AS n_links,
       arg_min_null(link, pos) AS first_link, min(crawl_timestamp) AS first_seen, max(crawl_timestamp) AS last_seen
FROM o GROUP BY name, price, postal_code, sub_category, timestamp
HAVING count(DISTINCT link) >= 2
