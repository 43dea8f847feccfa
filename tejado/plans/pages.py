"""Jobs over stored result pages (``listing_pages``).

Every page is parsed once per job by :func:`tejado.operators.extract.parse_pages`;
the jobs differ in what they keep from that pass. Header-only jobs never parse
HTML.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado import session
from tejado.functions import http
from tejado.operators import cards as card_ops
from tejado.operators import extract
from tejado.plans.output import publish
from tejado.sources.tables import read_table

# The sort-menu label of a page sorted newest first.
NEWEST_FIRST = "Ultimos Publicados (Más Recientes Primeros)"

SLOT = ["page_id", "row_no", "col_no"]


def scan_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stored result pages with their declared schema; fails if the stored schema differs."""
    pages = read_table(spark, table_dir, "listing_pages")
    return pages.select("page_id", "crawl_id", "page_no", "url", "fetched_at", "status_code", "html")


def parsed_pages(spark: SparkSession, table_dir: str, *extra: str, with_cards: bool = True) -> DataFrame:
    """Every stored page parsed once: page columns plus has_grid, next_url, sort_label and cards."""
    pages = read_table(spark, table_dir, "listing_pages")
    return extract.parse_pages(pages.select("page_id", "crawl_id", "page_no", "url", *extra, "html"),
                               with_cards=with_cards)


def is_newest_first(label="sort_label"):
    c = F.col(label) if isinstance(label, str) else label
    return c.eqNullSafe(F.lit(NEWEST_FIRST))


def _cards(spark, table_dir) -> DataFrame:
    return extract.explode_cards(parsed_pages(spark, table_dir))


def explode_cards(spark: SparkSession, table_dir: str) -> DataFrame:
    """The card slots present on each page: up to 15 rows in each of two columns."""
    return _cards(spark, table_dir).select("page_id", "crawl_id", "page_no", "row_no", "col_no")


def extract_card_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Visible text of title, rooms, price, both type labels and location of every card."""
    return _cards(spark, table_dir).select(*SLOT, "title", "rooms", "price", "type1", "type2", "location")


def extract_card_link(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each card's title link as an absolute URL."""
    return _cards(spark, table_dir).select(*SLOT, "link")


def extract_broker_alt(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alt text of each card's broker logo (NULL without a logo)."""
    return _cards(spark, table_dir).select(*SLOT, "broker_alt")


def extract_cards_all_pages(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """The extractor's full output, saved as the card table.

    NULL marks an absent element and '' an empty one; no card is dropped.
    """
    cards = _cards(spark, table_dir).select(*card_ops.CARD_COLUMNS)
    path = output_path or session.stable_dir(spark, "cards", table_dir)
    return publish(cards, path)


def extract_next_link(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each page's next-page link, resolved against the page url; NULL on the last page."""
    return parsed_pages(spark, table_dir, with_cards=False).select("page_id", "crawl_id", "url", "next_url")


def extract_sort_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """The selected entry of each page's sort menu."""
    return parsed_pages(spark, table_dir, with_cards=False).select("page_id", "sort_label")


def check_sort_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each page's sort label and whether it is the newest-first order."""
    parsed = parsed_pages(spark, table_dir, with_cards=False)
    return parsed.select("page_id", "sort_label", is_newest_first().alias("is_newest_first"))


def page_card_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per page: grid present, cards found and complete cards."""
    complete = F.aggregate(
        "cards", F.lit(0),
        lambda acc, c: acc + F.when(
            c["title"].isNotNull() & c["rooms"].isNotNull() & c["price"].isNotNull()
            & c["type1"].isNotNull() & c["location"].isNotNull() & c["link"].isNotNull(), 1
        ).otherwise(0),
    )
    return parsed_pages(spark, table_dir).select(
        "page_id", "crawl_id", "has_grid",
        F.size("cards").cast("int").alias("cards"),
        complete.cast("int").alias("complete_cards"),
    )


def with_page_times(pages: DataFrame) -> DataFrame:
    """Add last_modified_header, header_time and last_modified (header time, else fetch time)."""
    raw, parsed = http.last_modified("headers")
    return pages.withColumns({
        "last_modified_header": raw,
        "header_time": parsed,
    }).withColumn("last_modified", F.coalesce("header_time", "fetched_at"))


def document_last_modified(spark: SparkSession, table_dir: str) -> DataFrame:
    """A page's modification time as a browser reports it: header time, else fetch time."""
    pages = read_table(spark, table_dir, "listing_pages").select("page_id", "fetched_at", "headers")
    return with_page_times(pages).select(
        "page_id", "header_time", "last_modified",
        http.format_utc("last_modified").alias("last_modified_text"),
    )


def page_facts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per page: next link, sort label, newest-first flag and Last-Modified (raw and as a time)."""
    parsed = parsed_pages(spark, table_dir, "fetched_at", "headers", with_cards=False)
    return with_page_times(parsed).select(
        "crawl_id", "page_id", "url", "next_url", "sort_label",
        is_newest_first().alias("is_newest_first"), "last_modified_header", "last_modified",
    )


def page_freshness_job(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """Per page, the facts a crawler reads, saved as the page-facts table."""
    path = output_path or session.stable_dir(spark, "page_facts", table_dir)
    return publish(page_facts(spark, table_dir), path)


def append_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cards of every stored page followed by the collected card table, matched by column name.

    Nothing is de-duplicated: a slot delivered twice, or a listing on two
    pages, appears each time. ``source`` tells where a row came from.
    """
    extracted = _cards(spark, table_dir).select(*card_ops.CARD_COLUMNS).withColumn("source", F.lit("pages"))
    collected = read_table(spark, table_dir, "scraped_cards").select(*card_ops.CARD_COLUMNS)
    return extracted.unionByName(collected.withColumn("source", F.lit("card_table")))
