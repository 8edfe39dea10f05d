-- Distinct (link, sub_category) pairs per crawl day, NULL counting as a value.
SELECT crawl_date, count(*) AS n_listings
FROM (SELECT DISTINCT crawl_date, link, sub_category FROM articles)
GROUP BY crawl_date
