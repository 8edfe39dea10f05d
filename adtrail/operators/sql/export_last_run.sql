-- Every stored row of the latest run.
SELECT id, crawl_timestamp, link, name FROM articles
WHERE crawl_timestamp = (SELECT max(crawl_timestamp) FROM articles)
