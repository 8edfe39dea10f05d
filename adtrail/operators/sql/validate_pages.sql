-- Archived pages breaking a rule, with the broken rules in order.
SELECT fetch_id, reasons FROM (
  SELECT fetch_id, list_filter([
    CASE WHEN kind IS NULL OR kind NOT IN ('catalog', 'results') THEN 'kind_unknown' END,
    CASE WHEN html IS NULL OR html = '' THEN 'html_empty' END,
    CASE WHEN url IS NULL OR NOT starts_with(url, 'https://ads.example/') THEN 'url_origin' END,
    CASE WHEN fetched_at < crawl_timestamp THEN 'fetched_before_crawl' END,
    CASE WHEN kind = 'results' AND (lane_url IS NULL OR page_no IS NULL) THEN 'lane_missing' END,
    CASE WHEN row_number() OVER (PARTITION BY url, crawl_timestamp, html ORDER BY fetch_id) > 1 THEN 'duplicate_fetch' END
  ], lambda x: x IS NOT NULL) AS reasons FROM page_archive
) WHERE len(reasons) > 0
