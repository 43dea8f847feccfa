"""Declared schemas of the stored tables and of the records the jobs produce."""

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
TS = T.TimestampType()
HEADERS = T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", S)]))


def struct(*fields):
    return T.StructType([T.StructField(n, t) for n, t in fields])


CRAWL_RUNS = struct(
    ("crawl_id", L), ("profile", S), ("seed_url", S), ("max_pages", I),
    ("started_at", TS), ("stopped_at", TS), ("status", S),
)

LISTING_PAGES = struct(
    ("page_id", L), ("crawl_id", L), ("page_no", I), ("url", S), ("fetched_at", TS),
    ("status_code", I), ("headers", HEADERS), ("html", S),
)

CARD_TEXT_FIELDS = ("title", "rooms", "price", "type1", "type2", "location", "link", "broker_alt")

SCRAPED_CARDS = struct(
    ("crawl_id", L), ("page_id", L), ("page_no", I), ("row_no", I), ("col_no", I),
    *[(f, S) for f in CARD_TEXT_FIELDS],
    ("scraped_at", TS), ("ingested_at", TS),
)

CARD_RECORDS = struct(
    ("record_id", L), ("crawl_id", L), ("page_no", I), ("collected_at", TS), ("payload", S),
)

EXPORT_LINES = struct(("file_id", L), ("file_name", S), ("line_no", I), ("line", S))

DETAIL_FETCHES = struct(
    ("fetch_id", L), ("url", S), ("requested_at", TS), ("status_code", I), ("headers", HEADERS),
)

TABLES = {
    "crawl_runs": CRAWL_RUNS,
    "listing_pages": LISTING_PAGES,
    "scraped_cards": SCRAPED_CARDS,
    "card_records": CARD_RECORDS,
    "export_lines": EXPORT_LINES,
    "detail_fetches": DETAIL_FETCHES,
}

# One extracted card: grid position plus the raw text of each element.
# NULL marks an absent element, '' a present but empty one.
CARD = struct(
    ("crawl_id", L), ("page_id", L), ("page_no", I), ("row_no", I), ("col_no", I),
    *[(f, S) for f in CARD_TEXT_FIELDS],
)

# Listing columns of the saved clean CSV, in file order, with their header names.
CLEAN_CSV_COLUMNS = (
    ("title", "Title"), ("rooms", "Rooms"), ("price", "Price"), ("type", "Type"),
    ("location", "Location"), ("link", "Link"), ("broker", "Broker"),
    ("bedrooms", "Bedrooms"), ("bathrooms", "Bathrooms"),
    ("neighborhood", "Neighborhood"), ("city", "City"),
)

# Columns of the uncleaned six-column CSV written by the basic profile.
RAW_CSV_COLUMNS = (
    ("title", "Title"), ("rooms", "Rooms"), ("price", "Price"), ("type", "Type"),
    ("location", "Location"), ("link", "Link"),
)

CLEAN_LISTING_FIELDS = tuple(c for c, _ in CLEAN_CSV_COLUMNS)
