"""DuckDB reference SQL for the header jobs (:mod:`tejado.plans.fetches`, page times)."""

HTTP_DATE_RE = (
    "(Mon|Tue|Wed|Thu|Fri|Sat|Sun), [0-9]{2} (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    "[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} GMT"
)
VALUES = (
    "list_transform(list_filter(headers, lambda h: lower(h.name) = 'last-modified'), lambda h: h.value)"
)
RAW = "CASE WHEN len(vals) > 0 THEN array_to_string(vals, ', ') END"
PARSED = (
    f"CASE WHEN len(vals) = 1 AND regexp_full_match(vals[1], '{HTTP_DATE_RE}') "
    "THEN try_strptime(vals[1], '%a, %d %b %Y %H:%M:%S GMT') END"
)

HTTP_LAST_MODIFIED_SQL = f"""
SELECT fetch_id, url, {RAW} AS last_modified_header, {PARSED} AS last_modified
FROM (SELECT *, {VALUES} AS vals FROM detail_fetches)"""

DETAIL_FRESHNESS_PROBE_SQL = f"""
SELECT fetch_id, url, timezone('UTC', requested_at) AS requested_at, status_code,
       {RAW} AS last_modified_header, {PARSED} AS last_modified
FROM (SELECT *, {VALUES} AS vals FROM detail_fetches)"""

DOCUMENT_LAST_MODIFIED_SQL = f"""
SELECT page_id, header_time, last_modified, strftime(last_modified, '%m/%d/%Y %H:%M:%S') AS last_modified_text
FROM (
  SELECT page_id, header_time, coalesce(header_time, timezone('UTC', fetched_at)) AS last_modified
  FROM (SELECT page_id, fetched_at, {PARSED} AS header_time
        FROM (SELECT *, {VALUES} AS vals FROM listing_pages))
)"""

SCAN_PAGES_SQL = """
SELECT page_id, crawl_id, page_no, url, timezone('UTC', fetched_at) AS fetched_at, status_code, html
FROM listing_pages"""
