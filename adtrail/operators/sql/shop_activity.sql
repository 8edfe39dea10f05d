-- Distinct listings, sub-categories, span and days per professional shop.
SELECT pro_shop_link, count(DISTINCT link) AS n_links, count(DISTINCT sub_category) AS n_sub_categories,
       min(crawl_timestamp) AS first_seen, max(crawl_timestamp) AS last_seen, count(DISTINCT crawl_date) AS n_days
FROM articles WHERE pro_shop_link IS NOT NULL GROUP BY pro_shop_link
