-- Every stored row of the latest crawl day.
SELECT id, crawl_date, link, sub_category FROM articles
WHERE crawl_date = (SELECT max(crawl_date) FROM articles)
