"""Rules over extracted listing cards.

A card is one grid slot ``(page_id, row_no, col_no)`` of a stored result page.
The card table may hold the same slot more than once (repeated deliveries are
exact copies), so every rule starts from :func:`unique_slots`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado import session
from tejado.functions import text

SLOT = ("page_id", "row_no", "col_no")
# Card elements without which the collector drops a card. '' counts as present.
REQUIRED = ("title", "rooms", "price", "type1", "location", "link")
GRID_ROWS = 15
GRID_COLUMNS = 2
SLOTS_PER_PAGE = GRID_ROWS * GRID_COLUMNS

CARD_COLUMNS = (
    "crawl_id", "page_id", "page_no", "row_no", "col_no",
    "title", "rooms", "price", "type1", "type2", "location", "link", "broker_alt",
)


def unique_slots(cards: DataFrame, *columns: str) -> DataFrame:
    """Each slot once, with the slot keys and ``columns`` (all columns if none are named).

    Copies of a slot are identical, so de-duplicating the projected rows as a
    whole gives one row per slot. That runs as a hash aggregation on keys only
    (no sort) and shuffles only the named columns. Either way the
    de-duplication is partial (map-side) before its shuffle, so even a slot
    delivered very many times sends at most one copy per input partition.
    """
    if not columns:
        return cards.dropDuplicates(list(SLOT))
    keep = [*SLOT, *[c for c in columns if c not in SLOT]]
    return cards.select(*keep).distinct()


def kept_slots(cards: DataFrame, *columns: str) -> DataFrame:
    """Kept cards, each slot once (see :func:`unique_slots` for ``columns``).

    Copies of a slot are identical, so the completeness filter runs before the
    de-duplication; the shuffle then carries only the columns later steps use,
    not the ones needed for the filter.
    """
    return unique_slots(drop_incomplete_cards(cards), *columns)


def is_complete() -> Column:
    """True when every required element of the card is present (non-NULL)."""
    cond = F.lit(True)
    for c in REQUIRED:
        cond = cond & F.col(c).isNotNull()
    return cond


def drop_incomplete_cards(cards: DataFrame) -> DataFrame:
    """Keep cards whose required elements are all present; empty text is kept."""
    return cards.where(is_complete())


def clean_cards(cards: DataFrame, *, second_type: str = "right", site_token: str = text.SITE_TOKEN) -> DataFrame:
    """Add the final-profile listing columns to kept cards.

    type: combined labels, then the leading comma removed. ``second_type='right'``
    adds the second label on right-hand cards only, as the collector does;
    ``'both'`` adds it on every card.
    broker: multiple-seller links, logo text or no broker, then cleaned.
    bedrooms, bathrooms: from the rooms text. neighborhood, city: from the location.
    """
    if second_type not in ("right", "both"):
        raise ValueError("second_type must be 'right' or 'both'")
    beds, baths = text.parse_rooms("rooms")
    hood, city = text.split_location("location")
    combined = text.combine_types("type1", "type2", "col_no", both_columns=second_type == "both")
    return cards.withColumns({
        "type": text.clean_type(combined),
        "broker": text.clean_broker(text.assign_broker("link", "broker_alt"), site_token),
        "bedrooms": beds,
        "bathrooms": baths,
        "neighborhood": hood,
        "city": city,
    })


def paired_fallback(cards: DataFrame) -> DataFrame:
    """Paired-profile type and broker, decided per grid row ``(page_id, row_no)``.

    A row is paired when both its cards exist. Both cards get 'type1 type2' only
    when the row is paired and both have a second label, and keep their own logo
    text only when both have one; otherwise type1 and 'No Broker' for both.
    The group of a window here is one grid row, at most two cards.
    """
    row = Window.partitionBy("page_id", "row_no")
    both_exist = F.count(F.lit(1)).over(row) == 2
    both_type2 = F.count("type2").over(row) == 2
    both_logo = F.count("broker_alt").over(row) == 2
    return cards.withColumns({
        "type": F.when(both_exist & both_type2, F.concat("type1", F.lit(" "), "type2")).otherwise(F.col("type1")),
        "broker": F.when(both_exist & both_logo, F.col("broker_alt")).otherwise(F.lit(text.NO_BROKER)),
    })


def page_completeness(cards: DataFrame) -> DataFrame:
    """Per page: whether all 30 slots hold a card with every required element.

    bad_slots counts slots that are missing or lack a required element.
    """
    in_grid = F.col("row_no").between(1, GRID_ROWS) & F.col("col_no").between(1, GRID_COLUMNS)
    good = F.count_if(in_grid & is_complete()).cast("int")
    return (
        cards.groupBy("page_id")
        .agg(F.min("crawl_id").alias("crawl_id"), good.alias("_good"))
        .select(
            "page_id", "crawl_id",
            (F.col("_good") == SLOTS_PER_PAGE).alias("complete"),
            (F.lit(SLOTS_PER_PAGE) - F.col("_good")).cast("int").alias("bad_slots"),
        )
    )


class IncompletePages(RuntimeError):
    pass


def require_complete_pages(report: DataFrame) -> DataFrame:
    """Fail when any page of a :func:`page_completeness` report is incomplete.

    All incomplete pages are written as a table; the error gives their number and
    the table's path.
    """
    spark = report.sparkSession
    path = session.run_dir(spark, "incomplete_pages")
    report.where(~F.col("complete")).write.parquet(path)
    total = spark.read.schema(report.schema).parquet(path).count()
    if total:
        raise IncompletePages(f"{total} incomplete page(s), listed in {path}")
    return report


def position_in_group(rows: DataFrame, *, weight=None, page_order=("page_no", "page_id"),
                      slot_order=("row_no", "col_no"), group: str = "crawl_id", out: str = "seq_no") -> DataFrame:
    """Running position of each row within its group: by page, then grid row, then column.

    ``out`` is the 1-based position of the row's first unit, where a row
    occupies ``weight`` units (1 by default; the number of text lines for CSV
    records). Computed in two levels so no task holds a whole group: a window
    per page (at most 30 cards) gives the place on the page, and a window over
    the group's page totals (one row per page) gives each page's offset.
    """
    w = F.lit(1) if weight is None else (F.col(weight) if isinstance(weight, str) else weight)
    rows = rows.withColumn("_w", w.cast("bigint"))
    page_cols = ["page_id", *[c for c in page_order if c != "page_id"]]
    per_page = rows.groupBy(group, *page_cols).agg(F.sum("_w").alias("_n"))
    w_pages = Window.partitionBy(group).orderBy(*page_order, "page_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.select(group, "page_id", F.coalesce(F.sum("_n").over(w_pages), F.lit(0)).alias("_off"))
    w_slot = Window.partitionBy(group, "page_id").orderBy(*slot_order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_in_page", F.coalesce(F.sum("_w").over(w_slot), F.lit(0)))
    return (
        ranked.join(offsets, [group, "page_id"])
        .withColumn(out, (F.col("_off") + F.col("_in_page") + 1).cast("bigint"))
        .drop("_off", "_in_page", "_w")
    )


def rank_in_crawl(listings: DataFrame, **kw) -> DataFrame:
    """1-based rank of each listing in its crawl by page, grid row and column, without gaps."""
    return position_in_group(listings, **kw)
