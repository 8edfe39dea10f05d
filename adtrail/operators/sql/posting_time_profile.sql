-- Links by local weekday and hour of their first dated posting.
WITH o AS (SELECT *, row_number() OVER (ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS pos FROM articles WHERE link IS NOT NULL AND timestamp > 0),
f AS (SELECT link, arg_min_null(timestamp, pos) AS ts FROM o GROUP BY link),
l AS (SELECT to_timestamp(ts) AT TIME ZONE 'Europe/Berlin' AS t FROM f)
SELECT isodow(t)::INT AS weekday, hour(t)::INT AS hour, count(*) AS n_links FROM l GROUP BY ALL
