-- Days whose distinct links in a sub-category deviate over three standard deviations from the previous week.
WITH daily AS (
  SELECT crawl_date, sub_category, count(*) AS n_links
  FROM (SELECT DISTINCT crawl_date, sub_category, link FROM articles) GROUP BY ALL
), w AS (
  SELECT *, count(*) OVER win AS n, avg(n_links) OVER win AS mean7, stddev_pop(n_links) OVER win AS sd
  FROM daily
  WINDOW win AS (PARTITION BY sub_category ORDER BY crawl_date
                 RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT crawl_date, sub_category, n_links, mean7, (n_links - mean7) / sd AS z
FROM w WHERE n = 7 AND sd <> 0 AND abs((n_links - mean7) / sd) > 3
