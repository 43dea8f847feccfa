"""Sales reports: which listings were sold, where, and how soon.

A listing that its site no longer has counts as sold. That is read from the log of detail-page fetches:
the page was not found after every card of the listing and every fetch that still found it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado import session
from tejado.functions import text
from tejado.operators import cards as card_ops
from tejado.plans.output import save_table
from tejado.plans.refresh import GONE, secure
from tejado.sources.tables import read_table

FOUND = (200, 304)
#: From the first hyphen between white space on: the part of a county.
COUNTY_PART = r"(?sU)\s-\s.*"
DAY_MICROS = 86_400_000_000


def county(city: Column) -> Column:
    """The last part of a city text that isn't blank, without what follows a hyphen between spaces."""
    parts = F.filter(F.split(city, ","), lambda p: text.strip_unicode(p) != "")
    return text.strip_unicode(F.regexp_replace(F.try_element_at(parts, F.lit(-1)), COUNTY_PART, ""))


def listings(cards: DataFrame) -> DataFrame:
    """One row per link: when cards first and last showed it, and county and price of its latest card."""
    kept = card_ops.kept_slots(cards, "location", "link", "price", "scraped_at").where("link <> ''")
    _, city = text.split_location("location")
    place = [(-F.col(c)).alias(c) for c in card_ops.SLOT]  # of equally late cards, the first on the lowest page
    latest = F.max(F.struct("scraped_at", *place, city.alias("city"), text.parse_price("price").alias("price_usd")))
    seen = kept.groupBy(secure("link").alias("link")).agg(
        F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"), latest.alias("latest"))
    return seen.select("link", "first_seen", "last_seen", county(F.col("latest.city")).alias("county"), "latest.price_usd")


def listing_lives(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """(link, county, price_usd, started, ended, sold) of every listing that has a county.

    A listing starts with its first card. It ends when its page was first not found after the last sign of
    life, or, unsold, at that sign. Fetches are reduced to one row per link and time before they are joined.
    """
    fetches = fetches.select(secure("url").alias("link"), "requested_at", "status_code")
    alive = fetches.where(F.col("status_code").isin(*FOUND)).groupBy("link").agg(F.max("requested_at").alias("last_found"))
    gone = fetches.where(F.col("status_code") == GONE).select("link", "requested_at").distinct()
    lives = listings(cards).where("county <> ''").join(alive, "link", "left").withColumn("last_sign", F.greatest("last_seen", "last_found"))
    lives = save_table(lives, session.run_dir(cards.sparkSession, "listing_lives"))
    sales = gone.join(lives.select("link", "last_sign"), "link").where("requested_at > last_sign").groupBy("link").agg(
        F.min("requested_at").alias("sold_at"))
    return lives.join(sales, "link", "left").select(
        "link", "county", "price_usd", F.col("first_seen").alias("started"), F.coalesce("sold_at", "last_sign").alias("ended"),
        F.col("sold_at").isNotNull().alias("sold"))


def county_names(counts: DataFrame) -> DataFrame:
    """(county, name) from listing counts ``n`` per spelling: the commonest spelling of the same county."""
    spelled = counts.groupBy("county").agg(F.sum("n").alias("n")).withColumn("key", text.comparable("county"))
    names = spelled.groupBy("key").agg(F.min(F.struct((-F.col("n")).alias("rank"), "county")).getField("county").alias("name"))
    return spelled.join(names, "key").select("county", "name")


def _lives(spark: SparkSession, table_dir: str) -> DataFrame:
    return listing_lives(read_table(spark, table_dir, "scraped_cards"), read_table(spark, table_dir, "detail_fetches"))


def county_sales_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per county: listings, sold ones and the mean price."""
    counts = _lives(spark, table_dir).groupBy("county").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("sold").alias("sold"), F.sum("price_usd").alias("total"), F.count("price_usd").alias("priced"))
    counts = save_table(counts, session.run_dir(spark, "county_counts"))
    return counts.join(county_names(counts), "county").groupBy(F.col("name").alias("county")).agg(
        F.sum("n").alias("properties_listed"), F.sum("sold").alias("properties_sold"),
        F.try_divide(F.sum("total").cast("double"), F.sum("priced").cast("double")).alias("average_price"))


def share_left(ages: DataFrame, group: str) -> DataFrame:
    """Of each group, the share still on offer after each age at which something was sold.

    ``ages`` has the number ``n`` of listings that ended at an age of ``days`` and how many of them were
    ``sold``. A listing that ended unsold counts as on offer up to its age and says nothing about later ones
    (the Kaplan-Meier estimate). Windows hold one row per group and day.
    """
    older = Window.partitionBy(group).orderBy(F.desc("days"))
    so_far = Window.partitionBy(group).orderBy("days")
    sales = ages.withColumn("on_offer", F.sum("n").over(older)).where("sold > 0")
    return sales.select(group, "days", "on_offer", "sold", F.product(1 - F.col("sold") / F.col("on_offer")).over(so_far).alias("share_left"))


def time_on_market_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per county and number of days: listings on offer that long, those sold then, and the share left."""
    days = F.expr(f"CAST((unix_micros(ended) - unix_micros(started)) DIV {DAY_MICROS} AS INT)")
    counts = _lives(spark, table_dir).groupBy("county", days.alias("days")).agg(F.count(F.lit(1)).alias("n"), F.count_if("sold").alias("sold"))
    counts = save_table(counts, session.run_dir(spark, "county_ages"))
    ages = counts.join(county_names(counts), "county").groupBy(F.col("name").alias("county"), "days").agg(F.sum("n").alias("n"), F.sum("sold").alias("sold"))
    return share_left(ages, "county")
