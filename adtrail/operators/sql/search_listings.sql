-- Daily distinct listings whose name or description contains both stock search words.
SELECT id, link, name, price FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1)
WHERE (coalesce(contains(lower(name), 'neu'), false) OR coalesce(contains(lower(description), 'neu'), false))
  AND (coalesce(contains(lower(name), 'versand'), false) OR coalesce(contains(lower(description), 'versand'), false))
