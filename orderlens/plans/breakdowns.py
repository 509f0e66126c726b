"""Revenue, conversion, status and margin breakdowns over the fact table.

All are single grouped aggregates (partial aggregation before the shuffle), except
the two month shares, which add a window over the handful of groups in a month.
Text keys are grouped verbatim: 'usa' and 'USA' are different countries, and a
null key is a group of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import exact_mean, money, pct
from orderlens.operators.fact import completed
from orderlens.plans import duckdb_sql as q


def _status_is(text: str):
    return F.col("order_status") == text


def revenue_by_country_month(fact: DataFrame) -> DataFrame:
    """Completed revenue and distinct orders per customer country and month."""
    return (
        completed(fact)
        .groupBy("country", F.col("order_month").alias("month"))
        .agg(money(F.sum("net_sales")).alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )


def revenue_by_segment_label(fact: DataFrame) -> DataFrame:
    """Completed revenue, orders and buyers per marketing segment label."""
    return completed(fact).groupBy("segment_label").agg(
        money(F.sum("net_sales")).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def _conversion(fact: DataFrame, key) -> DataFrame:
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("orders"),
        pct(F.sum("completed_order"), F.count("completed_order")).alias("conversion_rate_pct"),
    )


def conversion_by_country(fact: DataFrame) -> DataFrame:
    """Orders and percent flagged completed per customer country."""
    return _conversion(fact, F.col("country"))


def conversion_by_month(fact: DataFrame) -> DataFrame:
    """Orders and percent flagged completed per order month."""
    return _conversion(fact, F.col("order_month").alias("month"))


def status_mix_by_month(fact: DataFrame) -> DataFrame:
    """Orders per status text and month, with each status's share of the month."""
    per = fact.groupBy(F.col("order_month").alias("month"), "order_status").agg(F.count(F.lit(1)).alias("orders"))
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per.withColumn("share_pct", pct(F.col("orders"), month_total))


def return_rate_by_category(fact: DataFrame) -> DataFrame:
    """Orders, returns, cancellations and their rates per category."""
    per = fact.groupBy("category").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(_status_is("Returned"), 1)).alias("returned"),
        F.count(F.when(_status_is("Cancelled"), 1)).alias("cancelled"),
    )
    return per.withColumns(
        {
            "return_rate_pct": pct(F.col("returned"), F.col("orders")),
            "cancel_rate_pct": pct(F.col("cancelled"), F.col("orders")),
        }
    )


def discount_mix(fact: DataFrame) -> DataFrame:
    """Completed orders, gross, net and discount given per discount level."""
    given = F.when(
        F.col("gross_sales").isNotNull() & F.col("net_sales").isNotNull(),
        F.col("gross_sales") - F.col("net_sales"),
    )
    return completed(fact).groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("orders"),
        money(F.sum("gross_sales")).alias("gross"),
        money(F.sum("net_sales")).alias("net"),
        money(F.sum(given)).alias("discount_given"),
    )


def average_order_value_by_month(fact: DataFrame) -> DataFrame:
    """Completed orders and exact mean order value per month."""
    return completed(fact).groupBy(F.col("order_month").alias("month")).agg(
        F.count(F.lit(1)).alias("completed_orders"),
        exact_mean(F.col("net_sales")).alias("avg_order_value"),
    )


def category_share_by_month(fact: DataFrame) -> DataFrame:
    """Each category's share of its month's completed revenue."""
    per = (
        completed(fact)
        .where(F.col("net_sales").isNotNull())
        .groupBy(F.col("order_month").alias("month"), "category")
        .agg(F.sum("net_sales").alias("_rev"))
    )
    month_total = F.sum("_rev").over(Window.partitionBy("month"))
    return per.select("month", "category", money(F.col("_rev")).alias("revenue"), pct(F.col("_rev"), month_total).alias("share_pct"))


def _line_profit():
    parts = F.col("net_sales").isNotNull() & F.col("unit_cost").isNotNull() & F.col("quantity").isNotNull()
    return F.when(parts, F.col("net_sales") - F.col("unit_cost") * F.col("quantity"))


def profit_by_product(fact: DataFrame) -> DataFrame:
    """Completed revenue, profit and units per product."""
    return completed(fact).groupBy("product_id").agg(
        F.max("product_name").alias("product_name"),
        F.sum("quantity").cast("long").alias("units"),
        money(F.sum("net_sales")).alias("revenue"),
        money(F.sum(_line_profit())).alias("profit"),
    )


def profit_by_category(fact: DataFrame) -> DataFrame:
    """Completed revenue, cost, profit and margin per category."""
    cost = F.col("unit_cost") * F.col("quantity")
    per = completed(fact).groupBy("category").agg(
        F.sum("net_sales").alias("_rev"),
        F.sum(cost).alias("_cost"),
        F.sum(F.col("net_sales") - cost).alias("_profit"),
    )
    return per.select(
        "category",
        money(F.col("_rev")).alias("revenue"),
        money(F.col("_cost")).alias("cost"),
        money(F.col("_profit")).alias("profit"),
        pct(F.col("_profit"), F.col("_rev")).alias("margin_pct"),
    )


# The same reports in SQL (DuckDB over the raw tables), stating what each returns.

REVENUE_BY_COUNTRY_MONTH_SQL = q.with_fact(
    f"""SELECT country, order_month AS month, {q.money('sum(net_sales)')} AS revenue,
       count(DISTINCT order_id) AS orders
FROM done GROUP BY country, order_month"""
)

REVENUE_BY_SEGMENT_LABEL_SQL = q.with_fact(
    f"""SELECT segment_label, {q.money('sum(net_sales)')} AS revenue,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers
FROM done GROUP BY segment_label"""
)

CONVERSION_BY_COUNTRY_SQL = q.with_fact(
    f"""SELECT country, count(*) AS orders,
       {q.round_div('sum(completed_order)', 'count(completed_order)', 2, 100)} AS conversion_rate_pct
FROM fact GROUP BY country"""
)

CONVERSION_BY_MONTH_SQL = q.with_fact(
    f"""SELECT order_month AS month, count(*) AS orders,
       {q.round_div('sum(completed_order)', 'count(completed_order)', 2, 100)} AS conversion_rate_pct
FROM fact GROUP BY order_month"""
)

STATUS_MIX_BY_MONTH_SQL = q.with_fact_ctes(
    """per AS (SELECT order_month AS month, order_status, count(*) AS orders FROM fact GROUP BY ALL)""",
    f"""SELECT month, order_status, orders,
       {q.round_div('orders', 'sum(orders) OVER (PARTITION BY month)', 2, 100)} AS share_pct
FROM per""",
)

RETURN_RATE_BY_CATEGORY_SQL = q.with_fact_ctes(
    """per AS (
    SELECT category, count(*) AS orders,
           count(*) FILTER (WHERE order_status = 'Returned') AS returned,
           count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled
    FROM fact GROUP BY category
)""",
    f"""SELECT category, orders, returned, cancelled,
       {q.round_div('returned', 'orders', 2, 100)} AS return_rate_pct,
       {q.round_div('cancelled', 'orders', 2, 100)} AS cancel_rate_pct
FROM per""",
)

DISCOUNT_MIX_SQL = q.with_fact(
    f"""SELECT discount_pct, count(*) AS orders,
       {q.money('sum(gross_sales)')} AS gross,
       {q.money('sum(net_sales)')} AS net,
       {q.money('sum(gross_sales - net_sales)')} AS discount_given
FROM done GROUP BY discount_pct"""
)

AVERAGE_ORDER_VALUE_BY_MONTH_SQL = q.with_fact(
    f"""SELECT order_month AS month, count(*) AS completed_orders,
       {q.mean_round('net_sales')} AS avg_order_value
FROM done GROUP BY order_month"""
)

CATEGORY_SHARE_BY_MONTH_SQL = q.with_fact_ctes(
    """per AS (
    SELECT order_month AS month, category, sum(net_sales) AS rev
    FROM done WHERE net_sales IS NOT NULL GROUP BY ALL
)""",
    f"""SELECT month, category, {q.money('rev')} AS revenue,
       {q.round_div('rev', 'sum(rev) OVER (PARTITION BY month)', 2, 100)} AS share_pct
FROM per""",
)

PROFIT_BY_PRODUCT_SQL = q.with_fact(
    f"""SELECT product_id, max(product_name) AS product_name, CAST(sum(quantity) AS BIGINT) AS units,
       {q.money('sum(net_sales)')} AS revenue,
       {q.money('sum(net_sales - unit_cost * quantity)')} AS profit
FROM done GROUP BY product_id"""
)

PROFIT_BY_CATEGORY_SQL = q.with_fact_ctes(
    """per AS (
    SELECT category, sum(net_sales) AS rev, sum(unit_cost * quantity) AS cost,
           sum(net_sales - unit_cost * quantity) AS profit
    FROM done GROUP BY category
)""",
    f"""SELECT category, {q.money('rev')} AS revenue, {q.money('cost')} AS cost,
       {q.money('profit')} AS profit, {q.round_div('profit', 'rev', 2, 100)} AS margin_pct
FROM per""",
)
