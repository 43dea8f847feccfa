"""Listings that offer the same property under different links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado import session
from tejado.functions import text
from tejado.operators import cards as card_ops
from tejado.operators.components import components
from tejado.plans.output import save_table
from tejado.sources.tables import read_table

#: Title or location texts that say nothing.
UNTOLD = ("", "n/a")


def same_property(cards: DataFrame) -> DataFrame:
    """(link, property, links, lowest_price, highest_price) of every link of the kept cards.

    Links go together if cards of theirs agree in title and location, however accents, case and spacing were
    typed, and so on from link to link. Each link is tied to the smallest one of its title and location, so a
    title that very many links share gives one tie a link. ``property`` is the smallest link of all.
    """
    spark = cards.sparkSession
    folder = session.run_dir(spark, "same_property")
    kept = card_ops.kept_slots(cards, "title", "location", "link", "price").where("link <> ''")
    price = text.parse_price("price")
    offers = kept.groupBy("link", "title", "location").agg(F.min(price).alias("lowest"), F.max(price).alias("highest"))
    offers = save_table(offers.withColumns({"what": text.comparable("title"), "place": text.comparable("location")}), f"{folder}/offers")
    told = offers.where(~F.col("what").isin(*UNTOLD) & ~F.col("place").isin(*UNTOLD)).select("link", "what", "place").distinct()
    first = told.groupBy("what", "place").agg(F.min("link").alias("first"))
    members = components(told.join(first, ["what", "place"]), "link", "first")
    links = offers.groupBy("link").agg(F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    links = links.join(members.withColumnRenamed("node", "link"), "link", "left").withColumn("property", F.coalesce("root", "link"))
    links = save_table(links, f"{folder}/links")
    properties = links.groupBy("property").agg(
        F.count(F.lit(1)).alias("links"), F.min("lowest").alias("lowest_price"), F.max("highest").alias("highest_price"))
    return links.join(properties, "property").select("link", "property", "links", "lowest_price", "highest_price")


def same_property_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every link with the property it offers, and that property's number of links and price range."""
    return same_property(read_table(spark, table_dir, "scraped_cards"))
