"""Writing job outputs as tables and reading them back.

Tables that replace earlier ones are published: each publication is a complete new
version ``v=<n>`` under the table's folder. Spark marks a folder with ``_SUCCESS`` only
after every file is in place and readers take the highest marked version, so they see one
whole table, never a mix of two, and results that were returned earlier stay readable.
Two writers racing for the same version fail on the existing folder.

A process removes its own earlier versions of a table beyond the last ``KEPT_VERSIONS``.
Versions that other processes wrote are never removed here.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

KEPT_VERSIONS = 5
_VERSION = re.compile(r"^v=(\d+)$")
_made: dict[str, list[str]] = defaultdict(list)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` and return the written table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _folder(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def versions(spark: SparkSession, root: str, *, committed: bool = True) -> list[int]:
    """Numbers of the versions under ``root``, ascending."""
    fs, p, jvm = _folder(spark, root)
    if not fs.exists(p):
        return []
    found = []
    for status in fs.listStatus(p):
        m = _VERSION.match(status.getPath().getName())
        if m and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))):
            found.append(int(m.group(1)))
    return sorted(found)


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:010d}"


def next_version(spark: SparkSession, root: str) -> str:
    """Path of a new version under ``root``, for the caller to write."""
    path = version_path(root, max(versions(spark, root, committed=False), default=0) + 1)
    made = _made[root]
    made.append(path)
    while len(made) > KEPT_VERSIONS:
        fs, old, _ = _folder(spark, made.pop(0))
        fs.delete(old, True)
    return path


def publish(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the current version of the table at ``root`` and return it as written."""
    return save_table(df, next_version(df.sparkSession, root))


def current_path(spark: SparkSession, root: str) -> str:
    """Folder of the current version of what is published at ``root``, such as a set of CSV files."""
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"no committed version under {root}")
    return version_path(root, found[-1])


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table at ``root``."""
    return spark.read.parquet(current_path(spark, root))
