"""Row numbers over a whole table, without sorting it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tejado import session
from tejado.plans.output import save_table


def number_rows(rows: DataFrame, *order: str, out: str) -> DataFrame:
    """Add ``out``: the place of each row, from 1, in ascending order of columns whose values differ from row to row.

    The rows are written in ranges, numbered within their range and shifted by the sizes of the ranges
    before. Only those sizes, one number for each shuffle partition, pass through the driver.
    """
    ranges = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    ranges = save_table(ranges, session.run_dir(rows.sparkSession, "ranges"))
    sizes = {r["_range"]: r["count"] for r in ranges.groupBy("_range").count().collect()}
    before = list(accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn(out, (place + F.get(F.lit(before), F.col("_range"))).cast("int")).drop("_range")
