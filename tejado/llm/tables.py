"""Schemas and small column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tejado.session import share_package
from tejado.sources.tables import read_table

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])
LABELS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("quality", T.IntegerType()),
    T.StructField("toxic", T.IntegerType()),
])


def documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``documents`` table of ``table_dir``, with the package sent to the workers that read its texts."""
    share_package(spark)
    return read_table(spark, table_dir, "documents", DOCUMENTS)


def labels(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``labels`` table of ``table_dir``."""
    return read_table(spark, table_dir, "labels", LABELS)


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text is an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def in_fold(folds: int, fold: int) -> Column:
    """True for the held-out documents: those whose CRC-32 of the id as text leaves ``fold`` modulo ``folds``.

    A document without an id belongs to no fold and is never held out.
    """
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def schema_with(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The schema of ``df`` with one more column."""
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores at its end until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
