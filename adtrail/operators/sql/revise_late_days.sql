WITH landed AS (
  SELECT crawl_date, link, sub_category,
         greatest(crawl_date + 1, CAST((landed_at AT TIME ZONE 'Europe/Berlin') - INTERVAL 1 HOUR AS DATE) + 1) AS night
  FROM articles),
firsts AS (SELECT crawl_date, link, sub_category, min(night) AS night FROM landed GROUP BY ALL),
added AS (SELECT crawl_date, night, count(*) AS n FROM firsts GROUP BY ALL),
nights AS (SELECT crawl_date, night, count(*) AS n_landed FROM landed GROUP BY ALL)
SELECT nights.crawl_date, nights.night, n_landed,
       CAST(sum(coalesce(n, 0)) OVER (PARTITION BY nights.crawl_date ORDER BY nights.night) AS BIGINT) AS n_listings,
       coalesce(n, 0) AS n_added
FROM nights LEFT JOIN added USING (crawl_date, night)
