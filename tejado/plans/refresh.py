"""Which listings to collect again, from the card table and the log of detail-page fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tejado import session
from tejado.functions import http
from tejado.plans.output import next_version, publish
from tejado.sources.tables import read_table

GONE = 404


def secure(url: str) -> Column:
    """A link with a leading 'http://' read as 'https://'."""
    return F.regexp_replace(url, "^http://", "https://")


def outdated_listings(cards: DataFrame, fetches: DataFrame) -> DataFrame:
    """(link, reason, last_scraped, last_modified) of listings removed or changed after their last card.

    Both logs are reduced to one row per link before they meet, with a first step ahead of the shuffle.
    """
    scraped = cards.where(F.col("link").isNotNull()).groupBy(secure("link").alias("link")).agg(F.max("scraped_at").alias("last_scraped"))
    _, modified = http.last_modified("headers")
    newest = F.max(F.struct("requested_at", "fetch_id", "status_code"))
    fetched = fetches.groupBy(secure("url").alias("link")).agg(F.max(modified).alias("last_modified"), newest.alias("newest"))
    removed = (F.col("newest.status_code") == GONE) & (F.col("newest.requested_at") > F.col("last_scraped"))
    reason = F.when(removed, "removed").when(F.col("last_modified") > F.col("last_scraped"), "changed")
    return scraped.join(fetched, "link").select("link", reason.alias("reason"), "last_scraped", "last_modified").where(F.col("reason").isNotNull())


def outdated_listings_job(spark: SparkSession, table_dir: str, output_dir: str | None = None) -> DataFrame:
    """Listings whose detail page was changed or removed after they were last scraped.

    Saves them as ``outdated/`` and their links, one a line, as text files in ``links/``.
    """
    out = output_dir or session.stable_dir(spark, "outdated_listings", table_dir)
    found = outdated_listings(read_table(spark, table_dir, "scraped_cards"), read_table(spark, table_dir, "detail_fetches"))
    found = publish(found, f"{out}/outdated")
    found.select("link").write.text(next_version(spark, f"{out}/links"))
    return found
