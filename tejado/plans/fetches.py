"""Jobs over HTTP fetches of listing detail pages (``detail_fetches``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tejado.functions import http
from tejado.sources.tables import read_table


def with_last_modified(fetches: DataFrame) -> DataFrame:
    raw, parsed = http.last_modified("headers")
    return fetches.withColumns({"last_modified_header": raw, "last_modified": parsed})


def http_last_modified(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each fetch's Last-Modified header (any letter case) and its parsed time."""
    fetches = read_table(spark, table_dir, "detail_fetches")
    return with_last_modified(fetches).select("fetch_id", "url", "last_modified_header", "last_modified")


def freshness(fetches: DataFrame) -> DataFrame:
    return with_last_modified(fetches).select(
        "fetch_id", "url", "requested_at", "status_code", "last_modified_header", "last_modified"
    )


def detail_freshness_probe(spark: SparkSession, table_dir: str) -> DataFrame:
    """For every detail-page fetch: URL, request time, status and Last-Modified time."""
    return freshness(read_table(spark, table_dir, "detail_fetches"))
