-- Pages, rows and run duration per run and lane of stored listings.
WITH lanes AS (SELECT crawl_timestamp, lane_url,
         min(lane_ord) AS lane_ord,
         arg_min_null(sub_category, pos) AS sub_category,
         arg_min_null(is_business_ad, pos) AS is_business_ad,
         max(page_no)::BIGINT AS n_pages, count(*) AS n_articles
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_timestamp, lane_url ORDER BY lane_ord NULLS FIRST, crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS pos
        FROM articles)
  GROUP BY crawl_timestamp, lane_url)
SELECT l.crawl_timestamp, l.lane_url, l.lane_ord, l.sub_category, l.is_business_ad, l.n_pages, l.n_articles,
       r.end_timestamp - r.start_timestamp AS duration
FROM lanes l LEFT JOIN crawl_runs r ON r.start_timestamp = l.crawl_timestamp
