"""How customers buy over time: shopping trips, the time to a second order, what follows what, and prices paid before."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.cleaning import is_completed
from orderlens.plans import duckdb_sql as q
from orderlens.session import materialize

GAP_DAYS = 3
# A pattern is reported if so many customers follow it, and so large a share of all buyers.
MIN_FOLLOWERS, MIN_SHARE = 10, 0.001


def purchases(orders: DataFrame) -> DataFrame:
    """Completed orders with a customer and a date."""
    return orders.where(is_completed() & F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())


def buying_sessions(orders: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Each customer's purchases joined into sessions, in which no two neighbours lie more than ``gap_days`` apart.

    Purchases are first summed per day and product, so that even the shared guest account's window holds at most one row
    for each day and product of the catalogue.
    """
    revenue = F.sum(F.coalesce("net_sales", F.lit(0)))
    daily = purchases(orders).groupBy("customer_id", "order_date", "product_id").agg(F.count(F.lit(1)).alias("orders"), revenue.alias("revenue"))
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    starts = F.coalesce(F.datediff("order_date", F.lag("order_date").over(by_date)) > gap_days, F.lit(True))
    numbered = daily.withColumn("_starts", starts.cast("int")).withColumn("session", F.sum("_starts").over(by_date).cast("int"))
    return numbered.groupBy("customer_id", "session").agg(
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.sum("orders").alias("orders"),
        F.count_distinct("product_id").alias("products"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def time_to_second_order(orders: DataFrame) -> DataFrame:
    """The share of customers still waiting after each number of days (Kaplan-Meier estimate).

    A customer returns on its second purchase date. One who has not returned is observed until the last order date.
    """
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    days = purchases(orders).select("customer_id", "order_date").distinct().withColumn("_n", F.row_number().over(by_date))
    customers = days.where("_n <= 2").groupBy("customer_id").agg(
        F.min("order_date").alias("start"), F.max(F.when(F.col("_n") == 2, F.col("order_date"))).alias("back")
    )
    until = orders.agg(F.max("order_date").alias("until"))
    waited = customers.crossJoin(F.broadcast(until)).withColumn("days", F.datediff(F.coalesce("back", "until"), "start"))
    counts = waited.groupBy("days").agg(F.count(F.lit(1)).alias("_all"), F.count("back").alias("returned"))
    # One row for each number of days, so these windows are short.
    later = Window.orderBy(F.desc("days"))
    left = counts.withColumn("at_risk", F.sum("_all").over(later)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.orderBy("days"))
    return left.select("days", "at_risk", "returned", stayed.alias("waiting_share"))


def price_in_force(orders: DataFrame) -> DataFrame:
    """Each order beside the price last charged for its product on an earlier day.

    Prices are reduced to one for each product and day before the look back, so a best-selling product's window holds
    one row a day.
    """
    last_order = F.max(F.struct("order_id", "unit_price"))
    daily = orders.where("product_id IS NOT NULL AND order_date IS NOT NULL").groupBy("product_id", "order_date").agg(last_order.alias("_last"))
    before = Window.partitionBy("product_id").orderBy("order_date")
    earlier = daily.select(
        "product_id",
        "order_date",
        F.lag("order_date").over(before).alias("previous_date"),
        F.lag("_last.unit_price").over(before).alias("previous_price"),
    )
    return orders.join(earlier, ["product_id", "order_date"], "left").select(
        "order_id",
        "product_id",
        "order_date",
        "unit_price",
        "previous_date",
        "previous_price",
        (F.col("unit_price") - F.col("previous_price")).cast("decimal(19,2)").alias("price_change"),
    )


def next_purchase_patterns(orders: DataFrame, min_followers: int = MIN_FOLLOWERS, min_share: float = MIN_SHARE) -> DataFrame:
    """Products that enough customers buy one after another, on later and later dates, in sequences of any length."""
    days = (
        purchases(orders)
        .where(F.col("product_id").isNotNull())
        .groupBy("customer_id", "order_date")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    )
    by_date = F.transform(F.sort_array(F.collect_list(F.struct("order_date", "products"))), lambda day: day["products"])
    histories = materialize(days.groupBy("customer_id").agg(by_date.alias("sequence")).select("sequence"))
    customers = histories.count()
    least = max(min_followers, -int(-min_share * customers // 1))
    # Half a customer less, because the search rounds the least number of followers up from a share.
    miner = PrefixSpan(minSupport=(least - 0.5) / max(customers, 1), maxPatternLength=2**31 - 1)
    found = miner.findFrequentSequentialPatterns(histories) if customers >= least else None
    if found is None:
        found = orders.sparkSession.createDataFrame([], "sequence array<array<bigint>>, freq bigint")
    # Products of one day are no sequence.
    single = found.where(F.forall("sequence", lambda day: F.size(day) == 1))
    patterns = materialize(single.select(F.flatten("sequence").alias("products"), F.col("freq").alias("customers")))
    steps = patterns.where(F.size("products") > 1).select(
        F.array_join(F.slice("products", 1, F.size("products") - 1), ",").alias("earlier"),
        F.element_at("products", -1).alias("next_product"),
        "customers",
    )
    starts = patterns.select(F.array_join("products", ",").alias("earlier"), F.col("customers").alias("earlier_customers"))
    share = (F.col("customers") / F.col("earlier_customers") * 100).alias("next_pct")
    return steps.join(starts, "earlier").select("earlier", "next_product", "customers", "earlier_customers", share)


_PURCHASES = """bought AS (
    SELECT * FROM orders WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND order_date IS NOT NULL
)"""

BUYING_SESSIONS_SQL = q.with_orders_ctes(
    _PURCHASES
    + """,
days AS (
    SELECT customer_id, order_date, coalesce(order_date - lag(order_date) OVER w > 3, true) AS starts
    FROM (SELECT DISTINCT customer_id, order_date FROM bought) WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
numbered AS (
    SELECT customer_id, order_date, sum(starts::INT) OVER (PARTITION BY customer_id ORDER BY order_date) AS session FROM days
)""",
    """SELECT customer_id, CAST(session AS INT) AS session, min(order_date) AS first_date, max(order_date) AS last_date,
       count(*) AS orders, count(DISTINCT product_id) AS products, CAST(sum(coalesce(net_sales, 0)) AS DOUBLE) AS revenue
FROM bought JOIN numbered USING (customer_id, order_date) GROUP BY customer_id, session""",
)

TIME_TO_SECOND_ORDER_SQL = q.with_orders_ctes(
    _PURCHASES
    + """,
starts AS (SELECT customer_id, min(order_date) AS start FROM bought GROUP BY customer_id),
waits AS (
    SELECT s.customer_id, min(b.order_date) AS back,
           coalesce(min(b.order_date), (SELECT max(order_date) FROM orders)) - any_value(s.start) AS days
    FROM starts s LEFT JOIN bought b ON b.customer_id = s.customer_id AND b.order_date > s.start GROUP BY s.customer_id
),
steps AS (
    SELECT d.days, (SELECT count(*) FROM waits w WHERE w.days >= d.days) AS at_risk, d.returned
    FROM (SELECT days, count(back) AS returned FROM waits GROUP BY days HAVING count(back) > 0) d
)""",
    """SELECT CAST(days AS INT) AS days, at_risk, returned,
       (SELECT product(1 - e.returned / e.at_risk) FROM steps e WHERE e.days <= steps.days) AS waiting_share
FROM steps""",
)

PRICE_IN_FORCE_SQL = q.with_orders_ctes(
    """daily AS (
    SELECT product_id, order_date, arg_max(unit_price, order_id) AS price FROM orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY product_id, order_date
)""",
    """SELECT o.order_id, o.product_id, o.order_date, o.unit_price, d.order_date AS previous_date, d.price AS previous_price,
       o.unit_price - d.price AS price_change
FROM orders o LEFT JOIN daily d ON d.product_id = o.product_id AND d.order_date = (
    SELECT max(order_date) FROM daily e WHERE e.product_id = o.product_id AND e.order_date < o.order_date)""",
)
