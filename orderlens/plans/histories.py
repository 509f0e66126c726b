"""How orders and monthly revenue change over time: order versions, late landings and drivers of change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.functions.dates import month_text, months_between_labels, shift_month, utc_date
from orderlens.operators.cleaning import clamp_negatives, first_arrival, is_completed
from orderlens.plans import duckdb_sql as q

VERSIONED = schemas.ORDER_COLUMNS[1:]


def order_versions(rows: DataFrame) -> DataFrame:
    """Dated versions of every order: a row opens one when it differs from the row landed just before it.

    ``valid_to`` is null for an order's latest version. Replayed rows equal their neighbour, so they open none.
    """
    arrivals = Window.partitionBy("order_id").orderBy("ingest_seq", "loaded_at")
    values = F.struct(*VERSIONED)
    before = F.lag(values).over(arrivals)
    opened = (
        rows.where(F.col("order_id").isNotNull())
        .withColumn("_opens", before.isNull() | ~values.eqNullSafe(before))
        .where("_opens")
    )
    return opened.select(
        "order_id",
        F.row_number().over(arrivals).cast("int").alias("version"),
        *VERSIONED,
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(arrivals).alias("valid_to"),
    )


def monthly_revenue_development(rows: DataFrame) -> DataFrame:
    """Per order month and landing month: completed orders and revenue landed until then, and their share."""
    orders = clamp_negatives(first_arrival(rows), ["net_sales"]).where(is_completed() & F.col("order_date").isNotNull())
    landed = orders.groupBy(
        month_text("order_date").alias("order_month"), month_text(utc_date("loaded_at")).alias("_landed")
    ).agg(
        F.count(F.lit(1)).alias("new_orders"),
        F.coalesce(F.sum("net_sales"), F.lit(0).cast("decimal(28,2)")).alias("_new"),
    )
    month = Window.partitionBy("order_month")
    until = month.orderBy("_landed").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    revenue = F.sum("_new").over(until).cast("double")
    whole = F.sum("_new").over(month).cast("double")
    return landed.select(
        "order_month",
        months_between_labels("_landed", "order_month").cast("int").alias("lag_months"),
        "new_orders",
        F.sum("new_orders").over(until).alias("orders"),
        revenue.alias("revenue"),
        F.when(whole != 0, revenue / whole * 100).alias("complete_pct"),
    )


def revenue_change_drivers(orders: DataFrame) -> DataFrame:
    """Each month's revenue change split into new products, dropped products, units sold and price paid.

    Every product month is also laid beside the month after it, so that one grouping compares the two.
    """
    sold = (
        orders.where(is_completed() & F.col("order_month").isNotNull() & F.col("product_id").isNotNull())
        .where(F.col("net_sales").isNotNull() & (F.col("quantity") > 0))
        .groupBy("order_month", "product_id")
        .agg(F.sum("quantity").cast("double").alias("q"), F.sum("net_sales").cast("double").alias("r"))
    )
    sides = F.array(
        F.struct(F.col("order_month").alias("month"), F.lit(1).alias("side")),
        F.struct(shift_month("order_month", 1).alias("month"), F.lit(0).alias("side")),
    )
    laid = sold.withColumn("_at", F.explode(sides)).select("_at.*", "product_id", "q", "r")

    def of(side: int, name: str):
        return F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{name}{side}")

    products = laid.groupBy("month", "product_id").agg(of(0, "q"), of(0, "r"), of(1, "q"), of(1, "r"))
    q0, r0, q1, r1 = (F.col(c) for c in ("q0", "r0", "q1", "r1"))

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0.0))

    months = products.groupBy("month").agg(
        F.count("q1").alias("_now"),
        F.count("q0").alias("_before"),
        total(r1).alias("revenue"),
        total(r0).alias("previous_revenue"),
        total(F.when(q0.isNull(), r1)).alias("new_products"),
        total(F.when(q1.isNull(), -r0)).alias("dropped_products"),
        total((q1 - q0) * r0 / q0).alias("volume"),
        total(r1 - q1 * r0 / q0).alias("price"),
    )
    return months.where((F.col("_now") > 0) & (F.col("_before") > 0)).drop("_now", "_before")


# The same results in SQL (DuckDB over the raw tables).

_VALUES = ", ".join(VERSIONED)

ORDER_VERSIONS_SQL = f"""
WITH landed AS (
    SELECT * FROM order_rows QUALIFY row_number() OVER (PARTITION BY order_id, ingest_seq ORDER BY loaded_at) = 1
),
changed AS (
    SELECT *, row_number() OVER w = 1 OR row({_VALUES}) IS DISTINCT FROM lag(row({_VALUES})) OVER w AS opens
    FROM landed WINDOW w AS (PARTITION BY order_id ORDER BY ingest_seq)
)
SELECT order_id, CAST(row_number() OVER w AS INT) AS version, {_VALUES},
       loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to
FROM changed WHERE opens WINDOW w AS (PARTITION BY order_id ORDER BY ingest_seq)"""

MONTHLY_REVENUE_DEVELOPMENT_SQL = """
WITH firsts AS (
    SELECT strftime(order_date, '%Y-%m') AS order_month, date_trunc('month', loaded_at) AS landed,
           date_trunc('month', order_date) AS ordered, greatest(coalesce(net_sales, 0), 0) AS net, order_status
    FROM order_rows QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
),
grouped AS (
    SELECT order_month, CAST(date_diff('month', ordered, landed) AS INT) AS lag_months, count(*) AS n, sum(net) AS r
    FROM firsts WHERE order_status = 'Completed' AND order_month IS NOT NULL GROUP BY ALL
)
SELECT order_month, lag_months, n AS new_orders,
       CAST(sum(n) OVER w AS BIGINT) AS orders, CAST(sum(r) OVER w AS DOUBLE) AS revenue,
       CAST(sum(r) OVER w AS DOUBLE) / nullif(CAST(sum(r) OVER (PARTITION BY order_month) AS DOUBLE), 0) * 100
FROM grouped WINDOW w AS (PARTITION BY order_month ORDER BY lag_months)"""

REVENUE_CHANGE_DRIVERS_SQL = q.with_orders_ctes(
    """
sold AS (
    SELECT date_trunc('month', order_date) AS m, product_id, CAST(sum(quantity) AS DOUBLE) AS q,
           CAST(sum(net_sales) AS DOUBLE) AS r
    FROM orders
    WHERE order_status = 'Completed' AND order_date IS NOT NULL AND product_id IS NOT NULL
          AND net_sales IS NOT NULL AND quantity > 0
    GROUP BY ALL
),
pairs AS (
    SELECT coalesce(a.m, b.m + INTERVAL 1 MONTH) AS m, a.q AS q1, a.r AS r1, b.q AS q0, b.r AS r0
    FROM sold a FULL JOIN sold b ON a.product_id = b.product_id AND a.m = b.m + INTERVAL 1 MONTH
)""",
    """SELECT strftime(m, '%Y-%m') AS month, sum(r1), sum(r0),
       coalesce(sum(r1) FILTER (WHERE q0 IS NULL), 0), coalesce(-sum(r0) FILTER (WHERE q1 IS NULL), 0),
       coalesce(sum((q1 - q0) * r0 / q0), 0), coalesce(sum(r1 - q1 * r0 / q0), 0)
FROM pairs GROUP BY m HAVING count(q1) > 0 AND count(q0) > 0""",
)
