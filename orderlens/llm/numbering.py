"""Running totals over a total order, without sending a group to one task.

Rows are ordered by a 64-bit hash, so equal slices of the hash range hold about
equally many rows of any group, however large the group is. The slices' totals are
summed first (a small table), then each slice adds up its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS = 10


def running_total(
    df: DataFrame,
    group: list[str],
    order_hash: Column,
    ties: list[str],
    value: str,
    output: str,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Add ``output``: the sum of ``value`` over the group's earlier rows.

    Rows are ordered by ``order_hash``, then by the ``ties`` columns. Rows equal in all
    of them are interchangeable. Null group keys form a group of their own; null values
    count as zero. ``slice_bits`` changes only how the work is spread, never the result.
    """
    keyed = df.withColumn("_hash", order_hash).withColumn(
        "_slice", F.shiftrightunsigned("_hash", 64 - slice_bits).cast("int")
    )
    # Null-safe join keys: a null group must find its own totals.
    keys = []
    for i, name in enumerate(group):
        keyed = keyed.withColumn(f"_null{i}", F.col(name).isNull()).withColumn(
            f"_key{i}", F.coalesce(F.col(name).cast("string"), F.lit(""))
        )
        keys += [f"_null{i}", f"_key{i}"]
    amount = F.coalesce(F.col(value), F.lit(0)).cast("long")
    slices = keyed.groupBy(*keys, "_slice").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(*keys, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    inside = (
        Window.partitionBy(*keys, "_slice")
        .orderBy("_hash", *ties)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(slices, [*keys, "_slice"])
        .withColumn(output, F.col("_start") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_hash", "_slice", "_start", *keys)
    )
