-- Pages reached and rows per run and lane.
SELECT crawl_timestamp, lane_url, max(page_no)::BIGINT AS n_pages, count(*) AS n_articles
FROM articles GROUP BY crawl_timestamp, lane_url
