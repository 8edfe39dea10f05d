-- Share of a lane's links already seen in the lane's previous run.
WITH runs AS (
  SELECT lane_url, crawl_timestamp, lag(crawl_timestamp) OVER (PARTITION BY lane_url ORDER BY crawl_timestamp) AS prev
  FROM (SELECT DISTINCT lane_url, crawl_timestamp FROM articles)
), links AS (SELECT DISTINCT lane_url, crawl_timestamp, link FROM articles WHERE link IS NOT NULL),
cur AS (
  SELECT r.lane_url, r.crawl_timestamp, r.prev, count(l.link) AS n_links,
         count(p.link) AS n_seen
  FROM runs r
  LEFT JOIN links l ON l.lane_url = r.lane_url AND l.crawl_timestamp = r.crawl_timestamp
  LEFT JOIN links p ON p.lane_url = r.lane_url AND p.crawl_timestamp = r.prev AND p.link = l.link
  WHERE r.prev IS NOT NULL
  GROUP BY r.lane_url, r.crawl_timestamp, r.prev
)
SELECT lane_url, crawl_timestamp, prev AS prev_crawl_timestamp, n_links, n_seen,
       CASE WHEN n_links > 0 THEN n_seen / n_links END AS overlap
FROM cur
