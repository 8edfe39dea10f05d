-- Daily distinct priced listings far from their sub-category's median in MAD units.
WITH d AS (SELECT id, sub_category, price FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY crawl_date, link, sub_category ORDER BY crawl_timestamp NULLS FIRST, fetched_at NULLS FIRST, lane_ord NULLS FIRST, page_no NULLS FIRST, card_pos NULLS FIRST, landed_at NULLS FIRST, id NULLS FIRST) AS rn FROM articles) WHERE rn = 1) WHERE price IS NOT NULL),
m AS (SELECT sub_category, median(price) AS m FROM d GROUP BY sub_category),
dev AS (SELECT d.*, abs(d.price - m.m) AS dev FROM d JOIN m USING (sub_category)),
mad AS (SELECT sub_category, median(dev) AS mad FROM dev GROUP BY sub_category)
SELECT id, sub_category, price, dev / mad AS score
FROM dev JOIN mad USING (sub_category)
WHERE mad <> 0 AND dev / mad > 5
