"""Cleaning of landed order rows.

An order can land more than once (re-sent later, or a replayed batch). The first
arrival, the copy with the lowest ``ingest_seq``, is the order of record. The
deduplication is a ``row_number() = 1`` window, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task forwards one row
per order, so a key that arrives very often cannot swamp a reducer.

Deduplication always comes before any status filter: a re-sent copy with another
status must not resurrect an order whose first arrival was filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import month_text
from orderlens.functions.numeric import clamp_at_zero

# Columns that may not be negative; below zero they are raised to zero.
CLAMPED = ("quantity", "unit_price", "discount_pct", "net_sales")

COMPLETED = "Completed"


def is_completed(status: str = "order_status"):
    """The order's status is exactly 'Completed' (case and blanks count)."""
    return F.col(status) == F.lit(COMPLETED)


def first_arrival(rows: DataFrame, key: str = "order_id", arrival: str = "ingest_seq") -> DataFrame:
    """One row per non-null key: the one that arrived first.

    Rows tied on (key, arrival) are exact replays, so either may be kept.
    """
    w = Window.partitionBy(key).orderBy(F.col(arrival).asc())
    return (
        rows.where(F.col(key).isNotNull())
        .withColumn("_arrival_rank", F.row_number().over(w))
        .where(F.col("_arrival_rank") == 1)
        .drop("_arrival_rank")
    )


def clamp_negatives(orders: DataFrame, columns=CLAMPED) -> DataFrame:
    """Raise negative amounts to zero, keeping nulls; other columns untouched."""
    types = {f.name: f.dataType for f in orders.schema.fields}
    return orders.withColumns({c: clamp_at_zero(c, types[c]) for c in columns})


def with_order_month(orders: DataFrame, date_col: str = "order_date") -> DataFrame:
    return orders.withColumn("order_month", month_text(date_col))


def first_orders(rows: DataFrame) -> DataFrame:
    """First arrivals with clamped amounts, the twelve order columns only."""
    return clamp_negatives(first_arrival(rows)).select(*schemas.ORDER_COLUMNS)


def clean_sales(rows: DataFrame) -> DataFrame:
    """Deduplicate to first arrivals, clamp negatives, add ``order_month``.

    Idempotent: cleaning the output again returns the same rows.
    """
    return with_order_month(first_orders(rows))
