"""Customer lifecycle reports over cleaned orders.

A single account (such as guest checkout) may place a large share of all orders,
so per-customer sequences are never built from raw orders: orders are first
aggregated to one row per (customer, month) or (customer, day) with partial
aggregation, and windows then run over those rows, whose number per customer is
bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import months_between_labels
from orderlens.functions.numeric import money, pct
from orderlens.operators.cleaning import is_completed
from orderlens.operators.joins import broadcast_if_small, left_join_dimension
from orderlens.plans import duckdb_sql as q


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def _dated_purchases(orders: DataFrame) -> DataFrame:
    return orders.where(is_completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def customer_lifetime_summary(orders: DataFrame) -> DataFrame:
    """Per customer: order counts by outcome, first and last completed dates, lifetime spend."""
    done = is_completed()
    done_date = F.when(done, F.col("order_date"))
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(done, 1)).alias("completed"),
            F.count(F.when(F.col("order_status") == "Returned", 1)).alias("returned"),
            F.count(F.when(F.col("order_status") == "Cancelled", 1)).alias("cancelled"),
            F.min(done_date).alias("first_completed"),
            F.max(done_date).alias("last_completed"),
            money(F.coalesce(F.sum(F.when(done, F.col("net_sales"))), _zero())).alias("lifetime_revenue"),
        )
    )


def _customer_months(orders: DataFrame) -> DataFrame:
    """One row per (customer, month) with purchases, with the customer's first month."""
    per = _dated_purchases(orders).groupBy("customer_id", "order_month").agg(
        F.coalesce(F.sum("net_sales"), _zero()).alias("_rev")
    )
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    return per.withColumn("_first", first)


def new_vs_returning_monthly(orders: DataFrame) -> DataFrame:
    """Per month: first-time and returning buyers and the revenue of each."""
    months = _customer_months(orders)
    is_new = F.col("order_month") == F.col("_first")
    return months.groupBy(F.col("order_month").alias("month")).agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
        money(F.coalesce(F.sum(F.when(is_new, F.col("_rev"))), _zero())).alias("new_revenue"),
        money(F.coalesce(F.sum(F.when(~is_new, F.col("_rev"))), _zero())).alias("returning_revenue"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-purchase month who buy again in each later month."""
    months = _customer_months(orders).withColumn(
        "months_since", months_between_labels(F.col("order_month"), F.col("_first")).cast("int")
    )
    active = months.groupBy(F.col("_first").alias("cohort"), "months_since").agg(F.count(F.lit(1)).alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn("retention_pct", pct(F.col("active"), F.col("cohort_size")))


def customer_country(customers: DataFrame) -> DataFrame:
    """Each customer key's country when all its rows agree (null counts as a value), else null."""
    return customers.groupBy("customer_id").agg(
        F.when(
            (F.count_distinct("country") == 1) & (F.count(F.lit(1)) == F.count("country")),
            F.max("country"),
        ).alias("country")
    )


def repeat_purchase_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of buyers with two or more completed orders, per country and overall."""
    buyers = (
        orders.where(is_completed() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    located = buyers.join(broadcast_if_small(customer_country(customers)), "customer_id", "left")
    repeat = F.col("_orders") >= 2
    per_country = located.groupBy("country").agg(
        F.count(F.lit(1)).alias("buyers"), F.count(F.when(repeat, 1)).alias("repeaters")
    )
    overall = located.agg(F.count(F.lit(1)).alias("buyers"), F.count(F.when(repeat, 1)).alias("repeaters")).select(
        F.lit("ALL").alias("country"), "buyers", "repeaters"
    )
    return per_country.unionByName(overall).withColumn(
        "repeat_rate_pct", pct(F.col("repeaters"), F.col("buyers"))
    )


def days_between_orders(orders: DataFrame) -> DataFrame:
    """Per customer: gaps in days between consecutive completed purchase dates."""
    days = _dated_purchases(orders).select("customer_id", "order_date").distinct()
    gap = F.datediff("order_date", F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date")))
    gaps = days.withColumn("_gap", gap).where(F.col("_gap").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("_gap").cast("double").alias("mean_gap_days"),
        F.min("_gap").cast("int").alias("min_gap_days"),
        F.max("_gap").cast("int").alias("max_gap_days"),
    )


def signup_to_first_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Days from each customer's signup to their first order."""
    first = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("first_order"))
    )
    signup = (
        customers.where(F.col("signup_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("signup_date").alias("signup_date"))
    )
    days = F.datediff("first_order", "signup_date")
    return signup.join(first, "customer_id").select(
        "customer_id", "signup_date", "first_order", days.alias("days"), (days < 0).alias("before_signup")
    )


def orphan_orders_report(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders with a missing or unknown customer or product key, by reason."""
    known_c = customers.select("customer_id").distinct().withColumn("_kc", F.lit(True))
    known_p = products.select("product_id").distinct().withColumn("_kp", F.lit(True))
    flagged = left_join_dimension(left_join_dimension(orders, known_c, "customer_id"), known_p, "product_id")
    bad_c = F.col("_kc").isNull()
    bad_p = F.col("_kp").isNull()
    reason = F.when(bad_c & bad_p, "both").when(bad_c, "customer").when(bad_p, "product")
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .groupBy("reason")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money(F.coalesce(F.sum(F.when(is_completed(), F.col("net_sales"))), _zero())).alias("completed_revenue"),
        )
    )


# The same reports in SQL (DuckDB over the raw tables), stating what each returns.

CUSTOMER_LIFETIME_SUMMARY_SQL = q.with_orders(
    """SELECT customer_id, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'Completed') AS completed,
       count(*) FILTER (WHERE order_status = 'Returned') AS returned,
       count(*) FILTER (WHERE order_status = 'Cancelled') AS cancelled,
       min(order_date) FILTER (WHERE order_status = 'Completed') AS first_completed,
       max(order_date) FILTER (WHERE order_status = 'Completed') AS last_completed,
       CAST(round(coalesce(sum(net_sales) FILTER (WHERE order_status = 'Completed'), 0), 2) AS DOUBLE) AS lifetime_revenue
FROM orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""
)

_PURCHASES = """
purchases AS (
    SELECT * FROM orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
firsts AS (SELECT customer_id, min(order_month) AS first_month FROM purchases GROUP BY customer_id)"""

NEW_VS_RETURNING_MONTHLY_SQL = q.with_orders_ctes(
    _PURCHASES,
    """SELECT order_month AS month,
       count(DISTINCT customer_id) FILTER (WHERE order_month = first_month) AS new_customers,
       count(DISTINCT customer_id) FILTER (WHERE order_month <> first_month) AS returning_customers,
       CAST(round(coalesce(sum(net_sales) FILTER (WHERE order_month = first_month), 0), 2) AS DOUBLE) AS new_revenue,
       CAST(round(coalesce(sum(net_sales) FILTER (WHERE order_month <> first_month), 0), 2) AS DOUBLE) AS returning_revenue
FROM purchases JOIN firsts USING (customer_id) GROUP BY order_month""",
)

COHORT_RETENTION_SQL = q.with_orders_ctes(
    _PURCHASES
    + """,
active AS (
    SELECT f.first_month AS cohort,
           CAST(date_diff('month', CAST(f.first_month || '-01' AS DATE), CAST(p.order_month || '-01' AS DATE)) AS INT) AS months_since,
           count(DISTINCT p.customer_id) AS active
    FROM purchases p JOIN firsts f USING (customer_id) GROUP BY ALL
),
sizes AS (SELECT first_month AS cohort, count(*) AS cohort_size FROM firsts GROUP BY first_month)""",
    f"""SELECT cohort, months_since, active, cohort_size, {q.round_div('active', 'cohort_size', 2, 100)} AS retention_pct
FROM active JOIN sizes USING (cohort)""",
)

REPEAT_PURCHASE_RATE_SQL = q.with_orders_ctes(
    """buyers AS (
    SELECT customer_id, count(*) AS n FROM orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL GROUP BY customer_id
),
countries AS (
    SELECT customer_id,
           CASE WHEN count(DISTINCT country) = 1 AND count(*) = count(country) THEN max(country) END AS country
    FROM shop_customers GROUP BY customer_id
),
located AS (SELECT b.*, c.country FROM buyers b LEFT JOIN countries c USING (customer_id)),
per AS (
    SELECT country, count(*) AS buyers, count(*) FILTER (WHERE n >= 2) AS repeaters FROM located GROUP BY country
    UNION ALL
    SELECT 'ALL', count(*), count(*) FILTER (WHERE n >= 2) FROM located
)""",
    f"SELECT country, buyers, repeaters, {q.round_div('repeaters', 'buyers', 2, 100)} AS repeat_rate_pct FROM per",
)

DAYS_BETWEEN_ORDERS_SQL = q.with_orders_ctes(
    """days AS (
    SELECT DISTINCT customer_id, order_date FROM orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
),
gaps AS (
    SELECT customer_id, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days
)""",
    """SELECT customer_id, count(*) AS gaps, avg(gap) AS mean_gap_days,
       CAST(min(gap) AS INT) AS min_gap_days, CAST(max(gap) AS INT) AS max_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY customer_id""",
)

SIGNUP_TO_FIRST_ORDER_SQL = q.with_orders_ctes(
    """firsts AS (
    SELECT customer_id, min(order_date) AS first_order FROM orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id
),
signups AS (
    SELECT customer_id, min(signup_date) AS signup_date FROM shop_customers
    WHERE signup_date IS NOT NULL GROUP BY customer_id
)""",
    """SELECT customer_id, signup_date, first_order, CAST(first_order - signup_date AS INT) AS days,
       first_order - signup_date < 0 AS before_signup
FROM signups JOIN firsts USING (customer_id)""",
)

ORPHAN_ORDERS_REPORT_SQL = q.with_orders_ctes(
    """flagged AS (
    SELECT o.*,
           o.customer_id IS NULL OR o.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL) AS bad_c,
           o.product_id IS NULL OR o.product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL) AS bad_p
    FROM orders o
)""",
    """SELECT CASE WHEN bad_c AND bad_p THEN 'both' WHEN bad_c THEN 'customer' ELSE 'product' END AS reason,
       count(*) AS orders,
       CAST(round(coalesce(sum(net_sales) FILTER (WHERE order_status = 'Completed'), 0), 2) AS DOUBLE) AS completed_revenue
FROM flagged WHERE bad_c OR bad_p GROUP BY 1""",
)
