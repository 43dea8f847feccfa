"""Exact medians per group, without gathering a group in one task.

Values are counted first, so repeats cost nothing later. The middle values are then found
digit by digit, twenty bits at a time from the highest: counts per digit and a running sum
over them (a million rows at most) tell which digit holds the middle, and only values that
begin with it are looked at in the next step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 20
#: Enough for decimal(18,2) values in hundredths, which need 60 bits.
SHIFTS = (40, 20, 0)


def middle_sums(counts: DataFrame, group: str, value: str = "value", count: str = "n") -> DataFrame:
    """(group, middle_sum): the sum of the two middle values of each group, which is twice its median.

    ``counts`` has one row per group and whole-number value, with the number of its occurrences; it is
    read once for each digit, so it should be a stored table. With an odd number of values the middle one
    counts twice. Values must lie within 60 bits.
    """
    total = F.sum(count)
    found = counts.groupBy(group).agg(F.array(F.expr(f"(sum({count}) - 1) div 2"), F.expr(f"sum({count}) div 2")).alias("r"), total.alias("_t"))
    found = found.select(group, F.posexplode("r").alias("which", "rank"), F.lit(0).cast("bigint").alias("prefix"))
    for shift in SHIFTS:
        prefix = F.lit(0).cast("bigint") if shift == SHIFTS[0] else F.shiftright(value, shift + DIGIT_BITS)
        digits = counts.select(group, prefix.alias("prefix"), F.shiftright(value, shift).alias("digit"), F.col(count).alias("_n"))
        if shift != SHIFTS[0]:
            digits = digits.join(found.select(group, "prefix").distinct(), [group, "prefix"], "left_semi")
        sums = digits.groupBy(group, "prefix", "digit").agg(F.sum("_n").alias("_n"))
        before = Window.partitionBy(group, "prefix").orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
        sums = sums.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        found = found.join(sums, [group, "prefix"]).where("rank >= _before AND rank < _before + _n").select(
            group, "which", (F.col("rank") - F.col("_before")).alias("rank"), F.col("digit").alias("prefix"))
    return found.groupBy(group).agg(F.sum("prefix").alias("middle_sum"))
