"""City summaries: listing counts and mean prices per city.

All aggregates are partial (map-side) aggregations followed by one shuffle on
the grouping key, so a city holding a large share of the listings costs no more
than any other. The mean is the exact decimal sum divided by the count, which
does not depend on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tejado.functions import text
from tejado.operators import cards as card_ops
from tejado.operators.ranking import number_rows

TOP_CITIES = 10


def mean_price(price: str = "price_usd") -> Column:
    """Mean of the non-NULL prices as a double; NULL when there are none."""
    return F.try_divide(F.sum(price).cast("double"), F.count(price).cast("double"))


LISTING_COLUMNS = ("crawl_id", "page_no", "price", "location", "link", "city", "price_usd")


def card_listings(cards: DataFrame, *columns: str) -> DataFrame:
    """Listings of the card table: each slot once, kept cards only, with ``columns`` (all of LISTING_COLUMNS if none are named).

    City and price_usd are taken before repeated slots are merged, so a summary shuffles only what it counts.
    """
    _, city = text.split_location("location")
    kept = card_ops.drop_incomplete_cards(cards).withColumns({"city": city, "price_usd": text.parse_price("price")})
    return card_ops.unique_slots(kept, *(columns or LISTING_COLUMNS))


def with_city(listings: DataFrame) -> DataFrame:
    """Rows that have a non-empty city."""
    return listings.where(F.col("city").isNotNull() & (F.col("city") != ""))


def city_summary(listings: DataFrame, *keys: str, price: str = "price_usd") -> DataFrame:
    """One row per (keys..., city): properties_sold and average_price."""
    return (
        with_city(listings)
        .groupBy(*keys, "city")
        .agg(F.count(F.lit(1)).alias("properties_sold"), mean_price(price).alias("average_price"))
    )


def count_by_city(listings: DataFrame) -> DataFrame:
    return with_city(listings).groupBy("city").agg(F.count(F.lit(1)).alias("properties_sold"))


def avg_price_by_city(listings: DataFrame, price: str = "price_usd") -> DataFrame:
    return with_city(listings).groupBy("city").agg(mean_price(price).alias("average_price"))


def sort_summary(summary: DataFrame) -> DataFrame:
    """Add seq_no: the rank of city in ascending code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    return number_rows(summary, "city", out="seq_no")


def top_cities(summary: DataFrame, n: int = TOP_CITIES) -> DataFrame:
    """The n cities with the most listings; ties by city in code-point order."""
    top = summary.orderBy(F.desc("properties_sold"), F.asc("city")).limit(n)
    w = Window.orderBy(F.desc("properties_sold"), F.asc("city"))
    return top.withColumn("top_no", F.row_number().over(w).cast("int"))


def approx_distinct_links(listings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact listing count and a HyperLogLog++ estimate of distinct links per city."""
    return (
        with_city(listings)
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("properties_sold"),
            F.approx_count_distinct("link", rsd).cast("double").alias("distinct_links"),
        )
    )


def approx_median_price(listings: DataFrame, accuracy: int = 10000, price: str = "price_usd") -> DataFrame:
    """Approximate median price per city (rank error about 1/accuracy) and the exact priced count."""
    return (
        with_city(listings)
        .where(F.col(price).isNotNull())
        .groupBy("city")
        .agg(
            F.count(price).alias("priced"),
            F.percentile_approx(price, 0.5, accuracy).cast("double").alias("median_price"),
        )
    )
