"""adtrail: classified-ad crawl archives turned into typed, deduplicated listing tables.

The package is a set of plain DataFrame functions. Sources read archived pages and stored
listings, operators extract, clean, cut, deduplicate and aggregate them, plans chain operators
into whole jobs, and streaming runs the same work incrementally.
"""

SITE_ORIGIN = "https://ads.example"
"""Origin prefixed to relative links found on pages."""

LOCAL_TZ = "Europe/Berlin"
"""Zone of the site's wall-clock times and of crawl days."""
