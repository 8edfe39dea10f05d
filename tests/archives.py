"""Small page archives and listing tables that tests make up."""

from adtrail import schemas

T = 1640785800
SITE = "https://ads.example"


def result_page(ids, next_href=None):
    """A result page with a card for each id; the id is part of name and link."""
    cards = "".join(f'<article class="aditem"><div class="aditem-main--middle"><h2><a href="/ad/{i}">Ad {i}</a></h2></div></article>' for i in ids)
    following = f'<a class="pagination-next" href="{next_href}"></a>' if next_href else ""
    return f"<html><body>{cards}{following}</body></html>"


def catalogue(mains):
    """A catalogue page: main categories, each with its sub-categories as name and count."""
    rows = ""
    for main, subs in mains.items():
        items = "".join(f'<li><a href="/{name.lower()}/c1">{name}</a><span class="text-light">({n})</span></li>' for name, n in subs)
        rows += (f'<div class="l-container-row"><h2 class="treelist-headline"><a href="/x">{main}</a>'
                 f'<span class="text-light">(9)</span></h2><ul>{items}</ul></div>')
    return f'<html><body><div class="contentbox">{rows}</div></body></html>'


def pages_table(spark, rows):
    """Archived pages from (fetch id, url, kind, run, fetched at, lane URL, page number, HTML)."""
    return spark.createDataFrame(rows, "fetch_id long, url string, kind string, crawl_timestamp long, fetched_at long, "
                                       "lane_url string, page_no int, html string").select(*schemas.PAGES.fieldNames())


def runs_table(spark, *starts, **options):
    """One run per start, with the given options and otherwise no limits."""
    defaults = dict.fromkeys(f.name for f in schemas.RUNS) | {"separate_business_ads": False, "max_pages": 50}
    return spark.createDataFrame([tuple((defaults | options | {"start_timestamp": s}).values()) for s in starts], schemas.RUNS)


def listings_table(spark, rows):
    """Stored listings from dictionaries; other columns are NULL."""
    return spark.createDataFrame([tuple(row.get(f.name) for f in schemas.LISTINGS) for row in rows], schemas.LISTINGS)
