"""Monthly revenue series and least-squares trend lines.

A series has one row per observed month (months with no completed order are
absent and take no index). Indexing is a ``row_number`` over months, per group
when a group key is given; the number of months is bounded by the calendar, so a
window over one group's months is always small. The fit uses Spark's
``regr_slope`` / ``regr_intercept`` aggregates, one pass per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.dates import shift_month
from orderlens.operators.fact import completed

SUM_TYPE = T.DecimalType(28, 2)


def monthly_series(fact: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., order_month, revenue decimal, month_idx) over completed, dated rows."""
    per = (
        completed(fact)
        .where(F.col("order_date").isNotNull())
        .groupBy(*keys, "order_month")
        .agg(F.coalesce(F.sum("net_sales"), F.lit(0).cast(SUM_TYPE)).alias("revenue"))
    )
    w = Window.partitionBy(*keys).orderBy("order_month") if keys else Window.orderBy("order_month")
    return per.withColumn("month_idx", (F.row_number().over(w) - 1).cast("int"))


def fit_line(series: DataFrame, keys: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Per group: slope, intercept, months and last_month of revenue on month_idx."""
    rows = series if where is None else series.where(where)
    y = F.col("revenue").cast("double")
    x = F.col("month_idx").cast("double")
    return rows.groupBy(*keys).agg(
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.count(F.lit(1)).alias("months"),
        F.max("order_month").alias("last_month"),
    )


def extend_line(fit: DataFrame, periods: int, keys: Sequence[str] = ()) -> DataFrame:
    """Next ``periods`` calendar months after last_month, valued on the line; needs 2+ months."""
    h = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_h")
    ahead = fit.where(F.col("months") >= 2).select(*keys, "slope", "intercept", "months", "last_month", h)
    value = F.col("slope") * (F.col("months") - 1 + F.col("_h")) + F.col("intercept")
    return ahead.select(
        *keys,
        shift_month(F.col("last_month"), F.col("_h")).alias("order_month"),
        F.round(value, 2).alias("forecast_net_sales"),
    )
