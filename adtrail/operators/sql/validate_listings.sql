-- Stored rows breaking at least one rule, with the broken rules in order.
SELECT id, reasons FROM (
  SELECT id, list_filter([
    CASE WHEN link IS NULL THEN 'link_null' END,
    CASE WHEN link IS NOT NULL AND NOT starts_with(link, 'https://ads.example/') THEN 'link_origin' END,
    CASE WHEN description IS NULL THEN 'description_null' END,
    CASE WHEN price < 0 THEN 'price_negative' END,
    CASE WHEN postal_code IS NOT NULL AND postal_code <> '' AND NOT regexp_full_match(postal_code, '[0-9]{5}') THEN 'postal_code_format' END,
    CASE WHEN timestamp > crawl_timestamp THEN 'posted_after_crawl' END,
    CASE WHEN fetched_at < crawl_timestamp THEN 'fetched_before_crawl' END,
    CASE WHEN len(errors) > 0 THEN 'errors_present' END,
    CASE WHEN crawl_date IS DISTINCT FROM (to_timestamp(crawl_timestamp) AT TIME ZONE 'Europe/Berlin')::DATE THEN 'crawl_date_mismatch' END
  ], lambda x: x IS NOT NULL) AS reasons FROM articles
) WHERE len(reasons) > 0
