"""Crawl jobs: walk each crawl's stored pages and turn the walked pages into listings.

Pages are parsed once per job and the parsed pages are written as a Parquet
table in a per-run folder, because the walk and the card extraction both read
them several times. Everything after the parse is native Spark.

Saved outputs go under ``output_dir`` (by default a folder under the
session's work folder keyed by the input folder):

* ``listings/``      the job's listings table
* ``csv/``           one CSV file per crawl that has listings, in ``crawl_id=N/``
* ``csv_lines/``     the same files as (crawl_id, line_no, line) rows
* ``flagged_pages/`` walked pages whose sort menu is not newest first
* ``card_counts/``   cards found, kept and dropped per crawl
* ``failed_crawls/`` (paired job) crawls whose first page fails the check

Each is published as a whole new version (see :mod:`tejado.plans.output`).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado import schemas, session
from tejado.operators import cards as card_ops
from tejado.functions import text as text_rules
from tejado.operators import crawl, csv_render, extract
from tejado.plans.output import next_version, publish, save_table
from tejado.plans.pages import is_newest_first
from tejado.sources.tables import read_table

PAGE_LIMIT = 3

FINAL_COLUMNS = (
    "crawl_id", "page_seq", "page_id", "row_no", "col_no",
    "title", "rooms", "price", "type", "location", "link", "broker",
    "bedrooms", "bathrooms", "neighborhood", "city",
)
FINAL_SCHEMA = T.StructType([
    T.StructField(c, T.LongType() if c in ("crawl_id", "page_id") else
                  T.IntegerType() if c in ("page_seq", "row_no", "col_no", "bedrooms", "bathrooms") else T.StringType())
    for c in FINAL_COLUMNS
])
BASIC_COLUMNS = ("crawl_id", "page_seq", "row_no", "col_no", "title", "rooms", "price", "type", "location", "link")
PAIRED_COLUMNS = ("crawl_id", "row_no", "col_no", "type", "broker", "title", "rooms", "price", "location", "link")


def parse_page_table(pages: DataFrame, path: str | None = None, *, with_cards: bool = True) -> DataFrame:
    """Pages parsed once and written as a Parquet table (no html column).

    Jobs read the parsed pages several times (walk steps, cards, flags); the
    written table cuts the lineage and, being columnar, lets the walk read only
    the page facts and not the card arrays.
    """
    spark = pages.sparkSession
    path = path or session.run_dir(spark, "parsed_pages")
    pages = pages.select("page_id", "crawl_id", "page_no", "url", "fetched_at", "html")
    return save_table(extract.parse_pages(pages, with_cards=with_cards), path)


def parsed_pages(spark: SparkSession, table_dir: str, *, with_cards: bool = True) -> DataFrame:
    """Every stored page parsed once and written as a table (no html column)."""
    return parse_page_table(read_table(spark, table_dir, "listing_pages"), with_cards=with_cards)


def walk(parsed: DataFrame, max_pages: int | None = PAGE_LIMIT):
    return crawl.walk(parsed.select("crawl_id", "page_id", "url", "fetched_at", "next_url"), max_pages)


def walked_cards(parsed: DataFrame, visited: DataFrame) -> DataFrame:
    """Cards of the walked pages, with page_seq and the page's sort facts."""
    pages = parsed.select("page_id", "page_no", "sort_label", "cards")
    return visited.join(pages, "page_id").select(
        "crawl_id", "page_seq", "page_id", "page_no", "sort_label", F.inline("cards"))


# -- walks --------------------------------------------------------------------

def follow_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each crawl's walk along next links, at most three pages."""
    visited, _ = walk(parsed_pages(spark, table_dir, with_cards=False), PAGE_LIMIT)
    return visited


def crawl_reachability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each crawl's walk to the end of its chain, with no page limit."""
    visited, _ = walk(parsed_pages(spark, table_dir, with_cards=False), None)
    return visited


def broken_page_chains(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crawls whose chain loops, points to a missing page, or leaves stored pages unreached."""
    parsed = parsed_pages(spark, table_dir, with_cards=False)
    _, ends = walk(parsed, None)
    stored = parsed.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("_stored"))
    return (
        ends.join(stored, "crawl_id")
        .select(
            "crawl_id", F.col("stop_reason").alias("ends_with"), F.col("pages_walked").alias("reached"),
            (F.col("_stored") - F.col("pages_walked")).cast("int").alias("unreached"),
        )
        .where((F.col("ends_with") != crawl.LAST_PAGE) | (F.col("unreached") > 0))
    )


# -- profile jobs ---------------------------------------------------------------

@dataclass
class FinalJobOutput:
    listings: DataFrame
    csv_lines: DataFrame
    flagged_pages: DataFrame
    card_counts: DataFrame
    output_dir: str
    csv_dir: str


def walked_pages(parsed: DataFrame, *, max_pages: int = PAGE_LIMIT) -> DataFrame:
    """One row per walked page: crawl_id, page_seq, page_id, page_no, sort_label, newest-first flag, cards."""
    visited, _ = walk(parsed, max_pages)
    pages = parsed.select("page_id", "page_no", "sort_label", "cards")
    return visited.join(pages, "page_id").withColumn("is_newest_first", is_newest_first())


def final_outputs(walked: DataFrame, *, second_type: str = "right",
                  require_newest: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(listings, flagged pages, card counts) of the final profile from walked pages."""
    flagged = walked.where(~F.col("is_newest_first")).select("crawl_id", "page_seq", "page_id", "sort_label")
    complete = F.aggregate("cards", F.lit(0), lambda acc, c: acc + F.when(
        c["title"].isNotNull() & c["rooms"].isNotNull() & c["price"].isNotNull()
        & c["type1"].isNotNull() & c["location"].isNotNull() & c["link"].isNotNull(), 1).otherwise(0))
    counts = walked.groupBy("crawl_id").agg(
        F.sum(F.size("cards")).cast("bigint").alias("cards_found"), F.sum(complete).cast("bigint").alias("cards_kept")
    ).withColumn("cards_dropped", F.col("cards_found") - F.col("cards_kept"))
    if require_newest:
        walked = walked.where(F.col("is_newest_first"))
    cards = walked.select("crawl_id", "page_seq", "page_id", "page_no", F.inline("cards"))
    kept = card_ops.drop_incomplete_cards(cards)
    listings = card_ops.clean_cards(kept, second_type=second_type).select(*FINAL_COLUMNS)
    return listings, flagged, counts


def final_listings(parsed: DataFrame, *, max_pages: int = PAGE_LIMIT, second_type: str = "right",
                   require_newest: bool = False) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(listings, flagged pages, card counts) of the final profile from parsed pages."""
    return final_outputs(walked_pages(parsed, max_pages=max_pages), second_type=second_type,
                         require_newest=require_newest)


def run_final_job(spark: SparkSession, table_dir: str, output_dir: str | None = None, *,
                  max_pages: int = PAGE_LIMIT, second_type: str = "right", require_newest: bool = False) -> FinalJobOutput:
    """Stored pages of each crawl to clean listings, saved with one clean CSV per crawl.

    The walked pages (with their cards) are written once to a per-run folder;
    listings, flagged pages and card counts are read from that table. The
    outputs go to ``output_dir``, where a new set of CSV files replaces the earlier one.
    """
    out = output_dir or session.stable_dir(spark, "listings_final" + ("_newest" if require_newest else ""), table_dir)
    scratch = session.run_dir(spark, "listings_final")
    parsed = parse_page_table(read_table(spark, table_dir, "listing_pages"), f"{scratch}/parsed")
    walked = save_table(walked_pages(parsed, max_pages=max_pages), f"{scratch}/walked_pages")
    listings, flagged, counts = final_outputs(walked, second_type=second_type, require_newest=require_newest)
    listings = publish(listings, f"{out}/listings")
    flagged = publish(flagged, f"{out}/flagged_pages")
    counts = publish(counts, f"{out}/card_counts")
    bound = max_pages * card_ops.SLOTS_PER_PAGE
    lines = csv_render.render_csv_lines(listings, schemas.CLEAN_CSV_COLUMNS, max_rows_per_group=bound)
    lines = publish(lines, f"{out}/csv_lines")
    csv_dir = next_version(spark, f"{out}/csv")
    csv_render.write_csv_files(lines, csv_dir, new_folder=True)
    return FinalJobOutput(listings, lines, flagged, counts, out, csv_dir)


def listings_final_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Main job: walked pages of each crawl to clean listings, saved as clean CSV files."""
    return run_final_job(spark, table_dir).listings


def listings_final_newest_only(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main job where pages not sorted newest first contribute no listings.

    The pages left out are listed with their sort label in ``flagged_pages``.
    """
    return run_final_job(spark, table_dir, require_newest=True).listings


def write_clean_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of each crawl's clean eleven-column CSV file."""
    return run_final_job(spark, table_dir).csv_lines


@dataclass
class BasicJobOutput:
    listings: DataFrame
    csv_lines: DataFrame
    output_dir: str
    csv_dir: str


def basic_listings(parsed: DataFrame, *, max_pages: int = PAGE_LIMIT) -> DataFrame:
    visited, _ = walk(parsed, max_pages)
    kept = card_ops.drop_incomplete_cards(walked_cards(parsed, visited))
    return kept.withColumn("type", F.col("type1")).select(*BASIC_COLUMNS, "page_id")


def run_basic_job(spark: SparkSession, table_dir: str, output_dir: str | None = None, *,
                  max_pages: int = PAGE_LIMIT) -> BasicJobOutput:
    """Walk up to three pages per crawl and save uncleaned six-column listings, one CSV per crawl."""
    out = output_dir or session.stable_dir(spark, "listings_basic", table_dir)
    parsed = parse_page_table(read_table(spark, table_dir, "listing_pages"))
    listings = publish(basic_listings(parsed, max_pages=max_pages), f"{out}/listings")
    bound = max_pages * card_ops.SLOTS_PER_PAGE
    lines = csv_render.render_csv_lines(listings, schemas.RAW_CSV_COLUMNS, max_rows_per_group=bound)
    lines = publish(lines, f"{out}/csv_lines")
    csv_dir = next_version(spark, f"{out}/csv")
    csv_render.write_csv_files(lines, csv_dir, new_folder=True)
    return BasicJobOutput(listings, lines, out, csv_dir)


def listings_basic_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Raw extraction job: six uncleaned columns per kept card of the walked pages."""
    return run_basic_job(spark, table_dir).listings.select(*BASIC_COLUMNS)


def write_raw_csv(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lines of each crawl's raw six-column CSV file."""
    return run_basic_job(spark, table_dir).csv_lines


@dataclass
class PairedJobOutput:
    listings: DataFrame
    failed_crawls: DataFrame


def paired_listings(pages: DataFrame) -> PairedJobOutput:
    """The first page of each crawl as paired listings; an incomplete page fails its crawl.

    Start pages are found from the light page columns first, so only one page
    per crawl is parsed.
    """
    starts = crawl.start_pages(pages.select("crawl_id", "page_id", "fetched_at"))
    first_pages = pages.join(starts.select("page_id"), "page_id", "left_semi")
    parsed = extract.parse_pages(first_pages.select("page_id", "crawl_id", "page_no", "url", "html"))
    cards = extract.explode_cards(parsed)
    report = card_ops.page_completeness(cards)
    failed = (
        starts.join(report.select("page_id", "bad_slots"), "page_id", "left")
        .select("crawl_id", "page_id",
                F.coalesce("bad_slots", F.lit(card_ops.SLOTS_PER_PAGE)).cast("int").alias("bad_slots"))
        .where(F.col("bad_slots") > 0)
    )
    passed = report.where(F.col("complete")).select("page_id")
    listings = card_ops.paired_fallback(cards.join(passed, "page_id")).select(*PAIRED_COLUMNS)
    return PairedJobOutput(listings, failed)


def run_paired_job(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> PairedJobOutput:
    """Preview job: paired listings of each crawl's first page, and the failed crawls, both saved."""
    out = output_dir or session.stable_dir(spark, "listings_paired", table_dir)
    result = paired_listings(read_table(spark, table_dir, "listing_pages"))
    return PairedJobOutput(
        publish(result.listings, f"{out}/listings"),
        publish(result.failed_crawls, f"{out}/failed_crawls"),
    )


def listings_paired_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Preview job: the first page of each crawl as seven-column paired listings."""
    return run_paired_job(spark, table_dir).listings


def paired_failed_crawls(spark: SparkSession, table_dir: str) -> DataFrame:
    """Crawls whose first page fails the paired check, with the page and its bad slot count."""
    return paired_listings(read_table(spark, table_dir, "listing_pages")).failed_crawls


# -- run reports and snapshots ---------------------------------------------------

def crawl_run_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per crawl run: pages walked, why the walk stopped, and cards found and kept."""
    runs = read_table(spark, table_dir, "crawl_runs").select("crawl_id")
    parsed = parsed_pages(spark, table_dir)
    visited, ends = walk(parsed, PAGE_LIMIT)
    cards = walked_cards(parsed, visited).groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("cards_found"), F.count_if(card_ops.is_complete()).alias("cards_kept"))
    return (
        runs.join(ends, "crawl_id", "left")
        .join(cards, "crawl_id", "left")
        .select(
            "crawl_id",
            F.coalesce("pages_walked", F.lit(0)).cast("int").alias("pages_walked"),
            F.coalesce("stop_reason", F.lit(crawl.NO_PAGES)).alias("stop_reason"),
            F.coalesce("cards_found", F.lit(0)).cast("bigint").alias("cards_found"),
            F.coalesce("cards_kept", F.lit(0)).cast("bigint").alias("cards_kept"),
        )
    )


# -- records in each profile's layout --------------------------------------------

# Record keys of each collector profile, in the order the collector writes them.
PROFILE_KEYS = {
    "paired": ("Type", "Broker", "Title", "Rooms", "Price", "Location", "Link"),
    "basic": ("Title", "Rooms", "Price", "Type", "Location", "Link"),
    "final": ("Title", "Rooms", "Price", "Type", "Location", "Link", "Broker"),
}
_KEY_COLUMN = {"Type": "type", "Broker": "broker", "Title": "title", "Rooms": "rooms", "Price": "price",
               "Location": "location", "Link": "link"}


def _payload(profile: str):
    fields = [F.col(_KEY_COLUMN[k]).alias(k) for k in PROFILE_KEYS[profile]]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def profile_records(parsed: DataFrame, runs: DataFrame, *, max_pages: int = PAGE_LIMIT) -> DataFrame:
    """Walked cards of every crawl as records of its profile: crawl_id, profile, page_seq, row_no, col_no, payload.

    final: kept cards of the walk, type with the right-hand second label, broker as assigned;
    basic: kept cards of the walk, first type label, no broker;
    paired: the first page only, all or nothing, type and broker decided per grid row.
    """
    profiles = runs.select("crawl_id", "profile")
    walked = walked_pages(parsed, max_pages=max_pages).join(profiles, "crawl_id")
    cards = walked.select("crawl_id", "profile", "page_seq", "page_id", F.inline("cards"))
    kept = card_ops.drop_incomplete_cards(cards)
    final = kept.where(F.col("profile") == "final").withColumns({
        "type": text_rules.combine_types("type1", "type2", "col_no"),
        "broker": text_rules.assign_broker("link", "broker_alt"),
    }).withColumn("payload", _payload("final"))
    basic = kept.where(F.col("profile") == "basic").withColumn("type", F.col("type1")).withColumn(
        "payload", _payload("basic"))
    firsts = crawl.start_pages(parsed.select("crawl_id", "page_id", "fetched_at")).join(profiles, "crawl_id")
    first_cards = extract.explode_cards(
        firsts.where(F.col("profile") == "paired").join(parsed.select("page_id", "cards"), "page_id"))
    passed = card_ops.page_completeness(first_cards).where(F.col("complete")).select("page_id")
    paired = card_ops.paired_fallback(first_cards.join(passed, "page_id")).withColumns({
        "profile": F.lit("paired"), "page_seq": F.lit(1), "payload": _payload("paired")})
    cols = ("crawl_id", "profile", "page_seq", "row_no", "col_no", "payload")
    return final.select(*cols).unionByName(basic.select(*cols)).unionByName(paired.select(*cols))


def project_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each crawl's walked cards laid out as its collector profile's records (JSON, keys in profile order)."""
    runs = read_table(spark, table_dir, "crawl_runs")
    return profile_records(parsed_pages(spark, table_dir), runs)
