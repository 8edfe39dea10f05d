-- Runs started after local midnight of the latest crawl day (later days included), with their
-- stored totals, beside that day's distinct (link, sub_category) count.
WITH d AS (SELECT max(crawl_date) AS day FROM articles),
lanes AS (
  SELECT crawl_timestamp, lane_url, max(page_no)::BIGINT AS n_pages, count(*) AS n_articles
  FROM articles GROUP BY crawl_timestamp, lane_url
),
per_run AS (
  SELECT crawl_timestamp, count(*) AS n_categories, sum(n_pages)::BIGINT AS total_pages,
         sum(n_articles)::BIGINT AS total_articles
  FROM lanes GROUP BY crawl_timestamp
),
cnt AS (
  SELECT count(*) AS n_listings
  FROM (SELECT DISTINCT link, sub_category FROM articles WHERE crawl_date = (SELECT day FROM d))
)
SELECT (SELECT day FROM d) AS crawl_date, (SELECT n_listings FROM cnt) AS n_listings,
       p.crawl_timestamp AS start_timestamp,
       strftime(to_timestamp(p.crawl_timestamp) AT TIME ZONE 'Europe/Berlin', '%H:%M:%S') AS start_time,
       r.end_timestamp - r.start_timestamp AS duration, p.n_categories, p.total_pages, p.total_articles,
       CASE WHEN r.end_timestamp - r.start_timestamp <> 0
            THEN p.total_articles / (r.end_timestamp - r.start_timestamp) END AS articles_per_second
FROM per_run p LEFT JOIN crawl_runs r ON r.start_timestamp = p.crawl_timestamp
WHERE p.crawl_timestamp > epoch((SELECT day FROM d)::TIMESTAMP AT TIME ZONE 'Europe/Berlin')
