import math
import os
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]

PROJECT_TABLES = ("crawl_runs", "listing_pages", "scraped_cards", "card_records", "export_lines", "detail_fetches")


def table_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("tejado-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        work = tempfile.mkdtemp(prefix="tejado-test-")
        session.sparkContext.setCheckpointDir(work)
    yield session


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(value):
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def as_rows(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


def assert_same_rows(got, expected):
    a, b = as_rows(got), as_rows(expected)
    if a != b:
        only_a = [r for r in a if r not in set(b)][:5]
        only_b = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; only in result: {only_a}; only expected: {only_b}")
