-- Per run, the lane with fewest rows and the lane with most pages; lowest lane order wins ties.
WITH lanes AS (SELECT crawl_timestamp, lane_url,
         min(lane_ord) AS lane_ord,
         arg_min_null(sub_category, pos) AS sub_category,
         arg_min_null(is_business_ad, pos) AS is_business_ad,
         max(page_no)::BIGINT AS n_pages, count(*) AS n_articles
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_timestamp, lane_url ORDER BY lane_ord NULLS FIRST, crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS pos
        FROM articles)
  GROUP BY crawl_timestamp, lane_url), labelled AS (SELECT *, sub_category || CASE WHEN is_business_ad THEN ' (gewerblich)' WHEN NOT is_business_ad THEN ' (privat)' ELSE ' (all)' END AS label FROM lanes)
SELECT crawl_timestamp,
       arg_min_null(label, n_articles * 1000000 + lane_ord) AS min_articles_category,
       min(n_articles) AS min_articles,
       arg_max_null(label, n_pages * 1000000 - lane_ord) AS max_pages_category,
       max(n_pages) AS max_pages
FROM labelled GROUP BY crawl_timestamp
