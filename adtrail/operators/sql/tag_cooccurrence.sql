-- Daily distinct listings carrying both tags of a pair (a tag with itself counts its rows).
WITH d AS (SELECT id, list_distinct(tags) AS t FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1)),
u AS (SELECT id, unnest(t) AS tag FROM d)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM u a JOIN u b ON a.id = b.id AND a.tag <= b.tag
WHERE a.tag IS NOT NULL AND b.tag IS NOT NULL
GROUP BY ALL
