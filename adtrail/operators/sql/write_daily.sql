-- Every stored row, unchanged.
SELECT id, crawl_date, tags, errors, link FROM articles
