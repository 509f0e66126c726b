"""Revenue from other angles: every subtotal at once, unusual days, and what later corrections change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_text
from orderlens.functions.numeric import money
from orderlens.operators.cleaning import is_completed
from orderlens.operators.fact import completed
from orderlens.plans import duckdb_sql as q
from orderlens.session import materialize

LEVELS = ("country", "category", "order_month")
# A day is compared with those so many days before and after it, and is unusual beyond so many times the usual spread.
NEAR_DAYS, LIMIT = 14, 5


def revenue_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue and orders for every combination of country, category and month, with all subtotals.

    An order fills several fact rows only if its customer or product does so in its dimension. Those few orders are told
    apart by id; all others are added up per combination before the subtotals are formed.
    """
    repeated = [
        table.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key, F.lit(True).alias(f"_{key}"))
        for table, key in ((customers, "customer_id"), (products, "product_id"))
    ]
    rows = completed(fact).join(repeated[0], "customer_id", "left").join(repeated[1], "product_id", "left")
    many = F.coalesce("_customer_id", "_product_id", F.lit(False))
    sums = rows.groupBy(*LEVELS, F.when(many, F.col("order_id")).alias("_order")).agg(
        F.count(F.when(~many, 1)).alias("_orders"), F.sum("net_sales").alias("_revenue")
    )
    totals = [F.grouping(c).cast("boolean").alias(name) for c, name in zip(LEVELS, ("country_total", "category_total", "month_total"))]
    cube = sums.cube(*LEVELS).agg(
        *totals, (F.sum("_orders") + F.count_distinct("_order")).alias("orders"), money(F.sum("_revenue")).alias("revenue")
    )
    return cube.where("orders > 0")


def revenue_anomalies(orders: DataFrame) -> DataFrame:
    """Days whose completed revenue is unusual for their weekday and season.

    A day's level is the median of the days around it. Its ratio to the level is compared with the weekday's median ratio
    and median deviation, which outliers hardly move. All this works on one row for each calendar day.
    """
    daily = orders.where(is_completed() & F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.sum(F.coalesce("net_sales", F.lit(0))).cast("double").alias("revenue")
    )
    span = daily.agg(F.min("order_date").alias("a"), F.max("order_date").alias("b")).where("a IS NOT NULL")
    days = span.select(F.explode(F.sequence("a", "b")).alias("order_date")).join(daily, "order_date", "left").fillna(0.0, "revenue")
    days = materialize(days)
    near = F.sequence(F.date_sub("order_date", NEAR_DAYS), F.date_add("order_date", NEAR_DAYS))
    levels = days.select(F.explode(near).alias("order_date"), "revenue").groupBy("order_date").agg(F.median("revenue").alias("level"))
    weekday = Window.partitionBy(F.dayofweek("order_date"))
    rated = (
        days.join(levels, "order_date")
        .withColumn("ratio", F.when(F.col("level") != 0, F.col("revenue") / F.col("level")))
        .withColumn("usual", F.median("ratio").over(weekday))
        .withColumn("off", F.abs(F.col("ratio") - F.col("usual")))
        .withColumn("spread", F.median("off").over(weekday))
    )
    no_level = F.col("level") == 0
    return rated.select(
        "order_date",
        "revenue",
        F.when(no_level, F.lit(0.0)).otherwise(F.col("level") * F.col("usual")).alias("expected"),
        F.when(no_level, F.col("revenue") > 0).otherwise(F.col("off") > LIMIT * F.col("spread")).alias("anomaly"),
    )


EFFECTS = ("reported_revenue", "current_revenue", "withdrawn", "added", "moved", "amended")


def revenue_restatement(rows: DataFrame) -> DataFrame:
    """Per month, the revenue of orders as first reported and as they stand now, and what makes the difference.

    An order's first row is what reports use; its last row has later returns, amounts and dates. One aggregate per order
    finds both.
    """
    earned = F.when((F.col("net_sales") > 0), F.col("net_sales")).otherwise(F.lit(0).cast("decimal(18,2)"))
    state = F.when(is_completed() & F.col("order_date").isNotNull(), F.struct(month_text("order_date").alias("month"), earned.alias("earned")))
    states = rows.where(F.col("order_id").isNotNull()).select("order_id", "ingest_seq", state.alias("state"))
    orders = states.groupBy("order_id").agg(
        F.min(F.struct("ingest_seq", "state")).alias("first"), F.max(F.struct("ingest_seq", "state")).alias("last")
    )
    was, now = F.col("first.state"), F.col("last.state")
    both = was.isNotNull() & now.isNotNull()
    same = both & (was["month"] == now["month"])

    def effects(month, **amounts) -> F.Column:
        zero = F.lit(0).cast("decimal(20,2)")
        return F.struct(month.alias("month"), *[F.coalesce(amounts.get(e, zero), zero).cast("decimal(20,2)").alias(e) for e in EFFECTS])

    reported = effects(
        was["month"],
        reported_revenue=was["earned"],
        withdrawn=F.when(now.isNull(), -was["earned"]),
        moved=F.when(both & ~same, -was["earned"]),
        amended=F.when(same, now["earned"] - was["earned"]),
    )
    current = effects(
        now["month"],
        current_revenue=now["earned"],
        added=F.when(was.isNull(), now["earned"]),
        moved=F.when(both & ~same, now["earned"]),
    )
    parts = orders.select(F.explode(F.array(reported, current)).alias("e")).select("e.*").where(F.col("month").isNotNull())
    return parts.groupBy("month").agg(*[F.sum(e).cast("double").alias(e) for e in EFFECTS])


REVENUE_CUBE_SQL = q.with_fact(
    f"""SELECT country, category, order_month, grouping(country) = 1 AS country_total, grouping(category) = 1 AS category_total,
       grouping(order_month) = 1 AS month_total, count(DISTINCT order_id) AS orders, {q.money('sum(net_sales)')} AS revenue
FROM done GROUP BY CUBE (country, category, order_month) HAVING count(*) > 0"""
)

REVENUE_ANOMALIES_SQL = q.with_orders_ctes(
    """daily AS (
    SELECT order_date, sum(coalesce(net_sales, 0)) AS revenue FROM orders
    WHERE order_status = 'Completed' AND order_date IS NOT NULL GROUP BY order_date
),
days AS (
    SELECT CAST(d.day AS DATE) AS order_date, CAST(coalesce(revenue, 0) AS DOUBLE) AS revenue
    FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS day FROM daily) d
    LEFT JOIN daily ON daily.order_date = d.day
),
levels AS (
    SELECT order_date, revenue, (SELECT median(revenue) FROM days e WHERE abs(e.order_date - d.order_date) <= 14) AS level FROM days d
),
ratios AS (SELECT *, CASE WHEN level <> 0 THEN revenue / level END AS ratio, dayofweek(order_date) AS weekday FROM levels),
usual AS (SELECT weekday, median(ratio) AS usual FROM ratios GROUP BY weekday),
spreads AS (SELECT weekday, any_value(usual) AS usual, median(abs(ratio - usual)) AS spread FROM ratios JOIN usual USING (weekday) GROUP BY weekday)""",
    """SELECT order_date, revenue, CASE WHEN level = 0 THEN 0 ELSE level * usual END AS expected,
       CASE WHEN level = 0 THEN revenue > 0 ELSE abs(ratio - usual) > 5 * spread END AS anomaly
FROM ratios JOIN spreads USING (weekday)""",
)

REVENUE_RESTATEMENT_SQL = """WITH states AS (
    SELECT order_id, ingest_seq, CASE WHEN order_status = 'Completed' THEN strftime(order_date, '%Y-%m') END AS month,
           CASE WHEN net_sales > 0 THEN net_sales ELSE 0 END AS earned
    FROM order_rows WHERE order_id IS NOT NULL
),
was AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1),
now AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq DESC) = 1),
pairs AS (SELECT w.month AS m1, w.earned AS e1, n.month AS m2, n.earned AS e2 FROM was w JOIN now n USING (order_id)),
parts AS (
    SELECT m1 AS month, e1 AS reported, 0 AS current, CASE WHEN m2 IS NULL THEN -e1 ELSE 0 END AS withdrawn, 0 AS added,
           CASE WHEN m2 <> m1 THEN -e1 ELSE 0 END AS moved, CASE WHEN m2 = m1 THEN e2 - e1 ELSE 0 END AS amended
    FROM pairs WHERE m1 IS NOT NULL
    UNION ALL
    SELECT m2, 0, e2, 0, CASE WHEN m1 IS NULL THEN e2 ELSE 0 END, CASE WHEN m2 <> m1 THEN e2 ELSE 0 END, 0
    FROM pairs WHERE m2 IS NOT NULL
)
SELECT month, CAST(sum(reported) AS DOUBLE) AS reported_revenue, CAST(sum(current) AS DOUBLE) AS current_revenue,
       CAST(sum(withdrawn) AS DOUBLE) AS withdrawn, CAST(sum(added) AS DOUBLE) AS added,
       CAST(sum(moved) AS DOUBLE) AS moved, CAST(sum(amended) AS DOUBLE) AS amended
FROM parts GROUP BY month"""
