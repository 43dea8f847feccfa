"""Read the stored Parquet tables with their declared schemas.

A table named ``name`` under a folder ``base`` is ``{base}/{name}.parquet``
(a file or a folder of part files). Reading checks the file schema against the
declared one and fails on a mismatch, so a changed upstream layout stops a job
instead of silently producing NULL columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tejado import schemas


class SchemaMismatch(ValueError):
    pass


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType))
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType))
    return dt


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    have = {f.name: _strip_nullability(f.dataType) for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != _strip_nullability(f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    declared = schema or schemas.TABLES[name]
    path = table_path(base, name)
    check_schema(spark.read.parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)
