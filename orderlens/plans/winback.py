"""Which sources bring customers worth having, and which customers at risk come back."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start, months_between_labels, shift_month
from orderlens.operators import rfm
from orderlens.operators.cleaning import is_completed
from orderlens.plans import duckdb_sql as q
from orderlens.plans import segments
from orderlens.session import materialize

WINDOW_DAYS = 90
MONTHS_AFTER = 3


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def acquisition_source_value(orders: DataFrame, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per traffic source of the first purchase: customers, repeat customers and revenue within ``window_days``.

    Purchases are first summed to one row per customer and day, so an account with very many orders stays small.
    Customers whose window reaches past the latest purchase are left out.
    """
    days = (
        orders.where(is_completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.coalesce(F.sum("net_sales"), _zero()).alias("_revenue"),
            F.min(F.struct("order_id", "traffic_source")).alias("_first_order"),
        )
        .withColumn("_first", F.min("order_date").over(Window.partitionBy("customer_id")))
    )
    inside = F.datediff("order_date", "_first") <= window_days
    buyers = materialize(
        days.groupBy("customer_id", "_first").agg(
            F.max("order_date").alias("_last"),
            F.sum(F.when(inside, F.col("_orders"))).alias("_orders"),
            F.sum(F.when(inside, F.col("_revenue"))).alias("_revenue"),
            F.min(F.when(F.col("order_date") == F.col("_first"), F.col("_first_order")))["traffic_source"].alias("traffic_source"),
        )
    )
    latest = buyers.agg(F.max("_last").alias("_latest"))
    return (
        buyers.crossJoin(F.broadcast(latest))
        .where(F.datediff("_latest", "_first") >= window_days)
        .groupBy("traffic_source")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("_orders") >= 2, 1)).alias("repeat_customers"),
            F.sum("_revenue").cast("double").alias("revenue"),
        )
        .withColumn("revenue_per_customer", F.col("revenue") / F.col("customers"))
    )


def _customer_months(fact: DataFrame) -> DataFrame:
    """Per customer and month: latest order date, and the completed orders' count, dates and amounts.

    ``spend`` counts an order once per matching dimension row, as the RFM report does; ``revenue`` counts it once.
    """
    done = is_completed()
    per_order = fact.groupBy(
        "order_id", "customer_id", "order_date", "order_month", "order_status", "net_sales"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    net = F.when(done, F.col("net_sales"))
    return (
        per_order.where(F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_month")
        .agg(
            F.max("order_date").alias("order_date"),
            F.count(F.when(done, 1)).alias("orders"),
            F.count_distinct(F.when(done, F.col("order_date"))).alias("dates"),
            F.min(F.when(done, F.col("order_date"))).alias("first"),
            F.max(F.when(done, F.col("order_date"))).alias("last"),
            F.coalesce(F.sum(net), _zero()).alias("revenue"),
            F.coalesce(F.sum((net * F.col("_copies")).cast("decimal(28,2)")), _zero()).alias("spend"),
        )
    )


def _at_risk(months: DataFrame, names: list[str]) -> DataFrame:
    """Customers away, at the end of a month, for over twice their usual gap, with their segment at that time.

    All months are scored in one pass over one row for each customer and named month since its first purchase.
    """
    ended = F.array(*[F.lit(name) for name in names])
    # A customer has one row for each month with purchases, so the window is short.
    so_far = Window.partitionBy("customer_id").orderBy("order_month")
    running = months.where((F.col("orders") > 0) & F.col("customer_id").isNotNull()).select(
        "customer_id",
        "order_month",
        F.lead("order_month").over(so_far).alias("_next"),
        F.sum("orders").over(so_far).alias("frequency"),
        F.sum("spend").over(so_far).cast("decimal(28,2)").alias("monetary"),
        F.sum("dates").over(so_far).alias("dates"),
        F.min("first").over(so_far).alias("first"),
        F.max("last").over(so_far).alias("last"),
    )
    unchanged = F.filter(ended, lambda m: (m >= F.col("order_month")) & (F.col("_next").isNull() | (m < F.col("_next"))))
    latest = months.groupBy("order_month").agg(F.max("order_date").alias("order_date"))
    snapshots = (
        latest.select(F.explode(F.filter(ended, lambda m: m >= F.col("order_month"))).alias("month"), "order_date")
        .groupBy("month")
        .agg(F.date_add(F.max("order_date"), 1).alias("snapshot_date"))
    )
    away = F.datediff(F.last_day(month_start("month")), "last")
    # away > 2 * (last - first) / (dates - 1), without a division
    overdue = (F.col("dates") >= 2) & (away * (F.col("dates") - 1) > F.datediff("last", "first") * 2)
    metrics = materialize(
        running.withColumn("month", F.explode(unchanged))
        .join(F.broadcast(snapshots), "month")
        .select(
            "month",
            "customer_id",
            F.datediff("snapshot_date", "last").alias("recency"),
            "frequency",
            "monetary",
            overdue.alias("overdue"),
        )
    )
    return rfm.score(metrics, by=["month"], keep=["overdue"]).where("overdue").select("month", "customer_id", "segment")


def customer_reactivation(fact: DataFrame) -> DataFrame:
    """Per month and segment: customers at risk, and how many buy again within the next three months.

    Each month is scored on the orders known by its end.
    """
    months = materialize(_customer_months(fact))
    bought = months.where((F.col("orders") > 0) & F.col("customer_id").isNotNull())
    latest = bought.agg(F.max("order_month").alias("_latest"))
    closed = (
        bought.select("order_month")
        .distinct()
        .crossJoin(F.broadcast(latest))
        .where(months_between_labels("_latest", "order_month") >= MONTHS_AFTER)
    )
    names = sorted(row["order_month"] for row in closed.collect())
    if not names:
        schema = "month string, segment string, at_risk bigint, reactivated bigint, reactivation_pct double, revenue double"
        return fact.sparkSession.createDataFrame([], schema)
    risky = _at_risk(months, names)
    before = F.explode(F.array(*[shift_month("order_month", -back) for back in range(1, MONTHS_AFTER + 1)]))
    returns = (
        bought.select("customer_id", before.alias("month"), "revenue")
        .groupBy("customer_id", "month")
        .agg(F.sum("revenue").alias("_revenue"))
    )
    return (
        risky.join(returns, ["customer_id", "month"], "left")
        .groupBy("month", "segment")
        .agg(
            F.count(F.lit(1)).alias("at_risk"),
            F.count("_revenue").alias("reactivated"),
            F.coalesce(F.sum("_revenue"), _zero()).cast("double").alias("revenue"),
        )
        .select(
            "month",
            "segment",
            "at_risk",
            "reactivated",
            (F.col("reactivated") / F.col("at_risk") * 100).alias("reactivation_pct"),
            "revenue",
        )
    )


# The same results in SQL (DuckDB over the raw tables).

_PURCHASES = """
buys AS (
    SELECT * FROM orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
)"""

ACQUISITION_SOURCE_VALUE_SQL = q.with_orders_ctes(
    _PURCHASES
    + """,
firsts AS (
    SELECT customer_id, order_date AS d, traffic_source FROM buys
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1
),
buyers AS (
    SELECT f.customer_id, f.traffic_source, count(*) AS n, sum(coalesce(b.net_sales, 0)) AS r
    FROM firsts f JOIN buys b ON b.customer_id = f.customer_id AND b.order_date <= f.d + 90
    WHERE f.d + 90 <= (SELECT max(order_date) FROM buys)
    GROUP BY ALL
)""",
    """SELECT traffic_source, count(*) AS customers, count(*) FILTER (WHERE n >= 2) AS repeat_customers,
       CAST(sum(r) AS DOUBLE) AS revenue, CAST(sum(r) AS DOUBLE) / count(*) AS revenue_per_customer
FROM buyers GROUP BY traffic_source""",
)


def reactivation_of_month_sql(month: str) -> str:
    """The rows of one month, from the segments of the orders known by its end."""
    known = re.sub(r"\bfact\b(?= AS \()", "all_fact", q.FACT_CTE).replace("done AS (SELECT * FROM fact", (
        f"fact AS (SELECT * FROM all_fact WHERE order_month <= '{month}'),\ndone AS (SELECT * FROM fact"
    ))
    return f"""WITH {known}, {segments.SCORED_CTES}, {_PURCHASES},
ends AS (SELECT last_day(CAST('{month}-01' AS DATE)) AS e),
risky AS (
    SELECT customer_id FROM buys, ends WHERE order_date <= e GROUP BY customer_id, e
    HAVING count(DISTINCT order_date) >= 2
       AND (e - max(order_date)) * (count(DISTINCT order_date) - 1) > 2 * (max(order_date) - min(order_date))
),
back AS (
    SELECT customer_id, sum(coalesce(net_sales, 0)) AS r FROM buys, ends
    WHERE order_date > e AND order_date <= last_day(e + INTERVAL 3 MONTH) GROUP BY customer_id
)
SELECT '{month}' AS month, segment, count(*) AS at_risk, count(r) AS reactivated,
       count(r) / count(*) * 100 AS reactivation_pct, CAST(coalesce(sum(r), 0) AS DOUBLE) AS revenue
FROM risky JOIN segments USING (customer_id) LEFT JOIN back USING (customer_id) GROUP BY segment"""
