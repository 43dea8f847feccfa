"""Gaps between crawls: a crawl of the newest listings that shows none of the crawl before may have missed some."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tejado import session
from tejado.plans import pages
from tejado.plans.output import save_table
from tejado.sources import records as rec
from tejado.sources.tables import read_table


def shown_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct (crawl_id, link) over stored pages, extracted cards and collected records, incomplete cards included."""
    parsed = pages.parsed_pages(spark, table_dir).select("crawl_id", F.explode("cards.link").alias("link"))
    cards = read_table(spark, table_dir, "scraped_cards").select("crawl_id", "link")
    records = rec.records_table(rec.parse_payloads(read_table(spark, table_dir, "card_records"))).select("crawl_id", "link")
    return parsed.unionByName(cards).unionByName(records).where("link <> ''").distinct()


def crawl_gaps(shown: DataFrame, runs: DataFrame) -> DataFrame:
    """Each crawl that shows listings, with the crawl of the same search before it and how much of that it shows again.

    ``shown`` is read twice, so it should be a stored table. Windows hold one row per crawl of a search.
    """
    sizes = shown.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("listings"))
    crawls = runs.select("crawl_id", "seed_url", "started_at").distinct().join(sizes, "crawl_id")
    before = F.lag("crawl_id").over(Window.partitionBy("seed_url").orderBy("started_at", "crawl_id"))
    crawls = crawls.select("crawl_id", "listings", before.alias("previous_crawl_id"))
    earlier = shown.select(F.col("crawl_id").alias("previous_crawl_id"), "link")
    again = shown.join(crawls.select("crawl_id", "previous_crawl_id"), "crawl_id").join(earlier, ["previous_crawl_id", "link"], "left_semi")
    again = again.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("again"))
    seen_before = F.when(F.col("previous_crawl_id").isNotNull(), F.coalesce("again", F.lit(0)))
    return crawls.join(again, "crawl_id", "left").select(
        "crawl_id", "previous_crawl_id", "listings", seen_before.alias("seen_before"), (seen_before == 0).alias("gap"))


def crawl_gap_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where crawls ran too seldom to see every new listing."""
    shown = save_table(shown_links(spark, table_dir), session.run_dir(spark, "shown_links"))
    return crawl_gaps(shown, read_table(spark, table_dir, "crawl_runs"))
