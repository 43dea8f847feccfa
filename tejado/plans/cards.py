"""Jobs over the extractor's card table (``scraped_cards``).

The card table holds one row per grid slot per page fetch, with repeated
deliveries of a slot as exact copies. Each job applies one rule of the listing
pipeline (or the whole cleaning) to every card, so a team can check or reuse
the rule on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado import session
from tejado.functions import text
from tejado.operators import cards as card_ops
from tejado.operators import summary as summ
from tejado.plans.output import publish
from tejado.sources.tables import read_table

SLOT = list(card_ops.SLOT)


def _cards(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "scraped_cards")


def _unique(spark, table_dir, *columns: str) -> DataFrame:
    return card_ops.unique_slots(_cards(spark, table_dir), *columns)


def _listings(spark, table_dir, *columns: str) -> DataFrame:
    return summ.card_listings(_cards(spark, table_dir), *columns)


# -- single rules, one row per card ------------------------------------------

def drop_incomplete_cards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cards whose title, rooms, price, first type, location and link are all present."""
    return card_ops.kept_slots(_cards(spark, table_dir), *card_ops.CARD_COLUMNS).select(*card_ops.CARD_COLUMNS)


def assign_broker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Broker text before cleaning: 'Multiple Sellers', the logo text, or 'No Broker'."""
    return _unique(spark, table_dir, "link", "broker_alt").select(*SLOT, text.assign_broker("link", "broker_alt").alias("broker"))


def clean_broker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logo text reduced to the agency name."""
    return _unique(spark, table_dir, "broker_alt").select(*SLOT, text.clean_broker("broker_alt").alias("broker_clean"))


def clean_type(spark: SparkSession, table_dir: str) -> DataFrame:
    """First type label without its leading comma."""
    return _unique(spark, table_dir, "type1").select(*SLOT, text.clean_type("type1").alias("type_clean"))


def combine_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Final-profile type: right-hand cards append their second label."""
    return _unique(spark, table_dir, "type1", "type2").select(*SLOT, text.combine_types("type1", "type2", "col_no").alias("type"))


def combine_types_both(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every card appends its second label; then the leading comma is removed."""
    combined = text.combine_types("type1", "type2", both_columns=True)
    return _unique(spark, table_dir, "type1", "type2").select(*SLOT, combined.alias("type"), text.clean_type(combined).alias("type_clean"))


def paired_fallback(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paired-profile type and broker, decided per grid row."""
    return card_ops.paired_fallback(_unique(spark, table_dir, "type1", "type2", "broker_alt")).select(*SLOT, "type", "broker")


def parse_price(spark: SparkSession, table_dir: str) -> DataFrame:
    """Price text as decimal(18,2), NULL when not numeric."""
    return _unique(spark, table_dir, "price").select(*SLOT, text.parse_price("price").alias("price_usd"))


def parse_rooms(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bedroom and bathroom counts from the rooms text (0 when unknown)."""
    beds, baths = text.parse_rooms("rooms")
    return _unique(spark, table_dir, "rooms").select(*SLOT, beds.alias("bedrooms"), baths.alias("bathrooms"))


def split_location(spark: SparkSession, table_dir: str) -> DataFrame:
    """Neighborhood and city from the location text."""
    hood, city = text.split_location("location")
    return _unique(spark, table_dir, "location").select(*SLOT, hood.alias("neighborhood"), city.alias("city"))


# -- city summaries -----------------------------------------------------------

def count_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listings per city, repeats and unpriced listings included."""
    return summ.count_by_city(_listings(spark, table_dir, "city"))


def avg_price_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean parsed price per city."""
    return summ.avg_price_by_city(_listings(spark, table_dir, "city", "price_usd"))


def city_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Listing count and mean price per city: the dashboard's table."""
    return summ.city_summary(_listings(spark, table_dir, "city", "price_usd"))


def sort_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The city summary with its position in code-point order of city."""
    return summ.sort_summary(city_summary(spark, table_dir)).select("seq_no", "city", "properties_sold", "average_price")


def chart_listing_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bar-chart series of listing counts, one bar per city in name order."""
    return sort_summary(spark, table_dir).select("seq_no", "city", "properties_sold")


def chart_average_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Bar-chart series of mean prices, one bar per city in name order."""
    return sort_summary(spark, table_dir).select("seq_no", "city", "average_price")


def city_summary_by_crawl(spark: SparkSession, table_dir: str) -> DataFrame:
    """The city summary of each crawl separately."""
    return summ.city_summary(_listings(spark, table_dir, "crawl_id", "city", "price_usd"), "crawl_id")


def top_cities_by_listings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten cities with the most listings."""
    top = summ.top_cities(city_summary(spark, table_dir))
    return top.select("top_no", "city", "properties_sold", "average_price")


def approx_distinct_listings_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per city: exact listing count and an estimate of distinct links."""
    return summ.approx_distinct_links(_listings(spark, table_dir, "city", "link"))


def approx_median_price_by_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per city: number of priced listings and an approximate median price."""
    return summ.approx_median_price(_listings(spark, table_dir, "city", "price_usd"))


# -- data quality reports -----------------------------------------------------

def incomplete_card_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per crawl: cards found, kept and dropped, and cards lacking a title or a link."""
    kept = F.count_if(card_ops.is_complete())
    return (
        _unique(spark, table_dir, "crawl_id", *card_ops.REQUIRED)
        .groupBy("crawl_id")
        .agg(
            F.count(F.lit(1)).alias("cards"),
            kept.alias("kept"),
            F.count_if(F.col("title").isNull()).alias("no_title"),
            F.count_if(F.col("link").isNull()).alias("no_link"),
        )
        .select("crawl_id", "cards", "kept", (F.col("cards") - F.col("kept")).alias("dropped"), "no_title", "no_link")
    )


def repeated_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links found in two or more slots of one crawl, with their slot and page counts."""
    kept = card_ops.kept_slots(_cards(spark, table_dir), "crawl_id", "link")
    return (
        kept.groupBy("crawl_id", "link")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.count_distinct("page_id").alias("pages"))
        .where(F.col("occurrences") >= 2)
    )


def listing_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """Position of each kept listing in its crawl: by page, grid row, then left before right."""
    kept = card_ops.kept_slots(_cards(spark, table_dir), "crawl_id", "page_no")
    return card_ops.rank_in_crawl(kept).select("crawl_id", "page_id", "row_no", "col_no", "seq_no")


def unparsed_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept listings with a non-empty price text that is not a number ('Llame', ...)."""
    listings = _listings(spark, table_dir, "price", "link", "city", "price_usd")
    non_empty = text.strip_unicode("price") != ""
    return listings.where(non_empty & F.col("price_usd").isNull()).select(*SLOT, "price", "link", "city")


def require_complete_cards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per page: complete when all 30 slots hold a card with every required element."""
    return card_ops.page_completeness(_unique(spark, table_dir, "crawl_id", *card_ops.REQUIRED))


def require_complete_cards_strict(spark: SparkSession, table_dir: str) -> DataFrame:
    """As :func:`require_complete_cards`, but fails when a page is incomplete, naming the table that lists all such pages."""
    return card_ops.require_complete_pages(require_complete_cards(spark, table_dir))


# -- cleaning -----------------------------------------------------------------

CLEAN_CARD_COLUMNS = (
    "crawl_id", "page_id", "page_no", "row_no", "col_no",
    "title", "rooms", "price", "type", "location", "link", "broker",
    "bedrooms", "bathrooms", "neighborhood", "city",
)


def clean_card_listings(cards: DataFrame, *, second_type: str = "right") -> DataFrame:
    """Kept cards of a card table as final-profile listings (one row per slot)."""
    kept = card_ops.kept_slots(cards, *card_ops.CARD_COLUMNS)
    return card_ops.clean_cards(kept, second_type=second_type).select(*CLEAN_CARD_COLUMNS)


def cards_to_clean_listings(spark: SparkSession, table_dir: str, output_path: str | None = None) -> DataFrame:
    """Clean the card table into final-profile listings and save them, replacing the previous table."""
    path = output_path or session.stable_dir(spark, "clean_listings", table_dir)
    return publish(clean_card_listings(_cards(spark, table_dir)), path)


# -- single steps of the rules above, one row per card --------------------------

def default_broker(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logo text, or 'No Broker' for a card without a logo (before the multiple-seller rule)."""
    broker = F.coalesce(F.col("broker_alt"), F.lit(text.NO_BROKER))
    return _unique(spark, table_dir, "broker_alt").select(*SLOT, broker.alias("broker"))


def flag_multiple_sellers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Whether a card's link is a multiple-seller group (case-sensitive 'MultipleSellers')."""
    flag = F.coalesce(F.instr("link", text.MULTIPLE_SELLERS_LINK) > 0, F.lit(False))
    return _unique(spark, table_dir, "link").select(*SLOT, "link", flag.alias("multiple_sellers"))


def broker_cut_suffix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logo text cut from its first hyphen (and the whitespace before it) to the end of the line."""
    cut = F.regexp_replace("broker_alt", text.BROKER_DASH, "$1")
    return _unique(spark, table_dir, "broker_alt").select(*SLOT, cut.alias("broker"))


def broker_drop_number(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logo text without any '#<digits>' (and the whitespace before it)."""
    dropped = F.regexp_replace("broker_alt", text.BROKER_NUM, "")
    return _unique(spark, table_dir, "broker_alt").select(*SLOT, dropped.alias("broker"))


def broker_drop_license(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logo text without any lower-case 'lic. <digits>' (and the whitespace before it)."""
    dropped = F.regexp_replace("broker_alt", text.BROKER_LIC, "")
    return _unique(spark, table_dir, "broker_alt").select(*SLOT, dropped.alias("broker"))


def broker_drop_site_name(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logo text without the site token, then stripped."""
    dropped = text.strip_unicode(F.replace(F.col("broker_alt"), F.lit(text.SITE_TOKEN), F.lit("")))
    return _unique(spark, table_dir, "broker_alt").select(*SLOT, dropped.alias("broker"))


def fill_location(spark: SparkSession, table_dir: str) -> DataFrame:
    """Location text with NULL read as ''."""
    return _unique(spark, table_dir, "location").select(*SLOT, F.coalesce("location", F.lit("")).alias("location"))


def fill_room_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Room counts as read (NULL when the rooms text does not match) and with unknown as 0."""
    raw_beds = F.regexp_extract("rooms", text.ROOMS, 1).try_cast("int")
    raw_baths = F.regexp_extract("rooms", text.ROOMS, 2).try_cast("int")
    known = raw_beds.isNotNull() & raw_baths.isNotNull()
    beds, baths = text.parse_rooms("rooms")
    return _unique(spark, table_dir, "rooms").select(
        *SLOT, F.when(known, raw_beds).alias("bedrooms_read"), F.when(known, raw_baths).alias("bathrooms_read"),
        beds.alias("bedrooms"), baths.alias("bathrooms"),
    )


def strip_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logo text and location with leading and trailing Unicode whitespace removed."""
    return _unique(spark, table_dir, "broker_alt", "location").select(
        *SLOT, text.strip_unicode("broker_alt").alias("broker"), text.strip_unicode("location").alias("location"))


def drop_null_city(spark: SparkSession, table_dir: str) -> DataFrame:
    """Kept listings that have a non-empty city: the rows the city summary groups."""
    return summ.with_city(_listings(spark, table_dir, "city")).select(*SLOT, "city")


def city_name_variants(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cities that differ only by case, accents (precomposed or decomposed) or spacing.

    One row per spelling of a place that has two or more spellings, with the
    spelling's listing count; the summaries keep them apart, this report shows
    how much that splits one place.
    """
    per_city = summ.count_by_city(_listings(spark, table_dir, "city")).withColumn("place_key", text.place_key("city"))
    spellings = per_city.groupBy("place_key").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("properties_sold").alias("place_listings"))
    return (
        per_city.join(spellings.where(F.col("spellings") >= 2), "place_key")
        .select("place_key", "city", "properties_sold", "spellings", "place_listings")
    )


def listing_price_changes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each change of a listing's price between consecutive crawls that show it with a price.

    A listing is a link. Per (link, crawl) the lowest parsed price of its kept
    slots and the time the crawl first showed it are taken (one row per link and
    crawl, partial-aggregated), then each link's crawls are ordered by that time
    (ties: crawl_id) and compared with the crawl before. The window holds one row
    per crawl that shows the link, never the link's card rows.
    """
    kept = card_ops.kept_slots(_cards(spark, table_dir), "crawl_id", "link", "price", "scraped_at")
    priced = kept.withColumn("price_usd", text.parse_price("price")).where(F.col("price_usd").isNotNull())
    seen = priced.groupBy("link", "crawl_id").agg(
        F.min("scraped_at").alias("seen_at"), F.min("price_usd").alias("price_usd"))
    order = Window.partitionBy("link").orderBy("seen_at", "crawl_id")
    with_prev = seen.withColumns({
        "previous_crawl_id": F.lag("crawl_id").over(order),
        "previous_price": F.lag("price_usd").over(order),
    })
    return (
        with_prev.where(F.col("previous_price").isNotNull() & (F.col("price_usd") != F.col("previous_price")))
        .select("link", "crawl_id", "seen_at", "price_usd", "previous_crawl_id", "previous_price",
                (F.col("price_usd") - F.col("previous_price")).alias("change"))
    )
