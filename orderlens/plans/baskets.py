"""Product pairs bought by the same customers, for cross-selling.

Customers are hashed into buckets of about ``CUSTOMERS_PER_BUCKET``. Inside each
bucket a grouped pandas task counts, for every product pair, how many of the
bucket's customers bought both; it returns one row per distinct pair, so what
is shuffled is bounded by the number of product pairs, not by the number of
baskets. Spark then adds the buckets' counts per pair. A basket of more than
``BASKET_PART`` products is cut into parts, and every two parts meet in a bucket
of their own, so that no task pairs a large account's whole basket with itself.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import is_completed
from orderlens.operators.joins import broadcast_if_small
from orderlens.plans import duckdb_sql as q
from orderlens.session import materialize
from orderlens.sources.synthetic import numbered_keys

CUSTOMERS_PER_BUCKET = 20_000
BASKET_PART = 1_000
# A task pairs up about so many rows at a time.
PAIRS_AT_ONCE = 4_000_000
MIN_CUSTOMERS = 20
PAIR_COUNTS = "a long, b long, customers long"


def basket_items(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, product_id) over completed orders with both keys."""
    return (
        orders.where(is_completed() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
        .select("customer_id", "product_id")
        .distinct()
    )


def _pair_counter():
    """Build the per-bucket counter as a closure, so that it ships to executors by value."""
    pairs_at_once = PAIRS_AT_ONCE

    def count_pairs_in_bucket(rows: pd.DataFrame) -> pd.DataFrame:
        """For one bucket of baskets (customer_id, item): customers per item pair a <= b.

        With a column ``side``, items of side 0 are paired with those of side 1 only.
        """
        if rows.empty:
            return pd.DataFrame({"a": [], "b": [], "customers": []}, dtype="int64")
        width = int(rows["item"].max()) + 1
        size = rows.groupby("customer_id")["item"].transform("size")
        rows = rows.assign(_size=size).sort_values("customer_id", kind="stable")
        # Whole customers, cut where their pairs add up to the bound.
        first = ~rows["customer_id"].duplicated()
        chunk = (rows["_size"].astype("int64") ** 2).where(first, 0).cumsum() // pairs_at_once
        chunk = chunk.groupby(rows["customer_id"]).transform("first")
        counted = []
        for _, part in rows.groupby(chunk):
            left, right = (part[part["side"] == 0], part[part["side"] == 1]) if "side" in part else (part, part)
            both = left[["customer_id", "item"]].merge(right[["customer_id", "item"]], on="customer_id", suffixes=("_a", "_b"))
            if "side" not in part:
                both = both[both["item_a"] <= both["item_b"]]
            low, high = both[["item_a", "item_b"]].min(axis=1), both[["item_a", "item_b"]].max(axis=1)
            codes, counts = np.unique(low.to_numpy(np.int64) * width + high.to_numpy(np.int64), return_counts=True)
            counted.append(pd.Series(counts.astype(np.int64), index=codes))
        total = pd.concat(counted).groupby(level=0).sum()
        codes = total.index.to_numpy(np.int64)
        return pd.DataFrame({"a": codes // width, "b": codes % width, "customers": total.to_numpy(np.int64)})

    return count_pairs_in_bucket


count_pairs_in_bucket = _pair_counter()


def split_baskets(indexed: DataFrame) -> DataFrame:
    """The items of large baskets, repeated for every two parts that must meet in one group.

    The parts ``_low`` and ``_high`` meet as sides 0 and 1; where a part meets itself, ``side`` is null.
    """
    sizes = indexed.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > BASKET_PART)
    parts = F.ceil(F.col("_n") / BASKET_PART).cast("int")
    large = indexed.join(broadcast_if_small(sizes), "customer_id").withColumn("_parts", parts)
    large = large.withColumn("_p", F.pmod(F.xxhash64("item"), F.col("_parts")).cast("int"))
    large = large.withColumn("_q", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)))
    side = F.when(F.col("_p") < F.col("_q"), 0).when(F.col("_p") > F.col("_q"), 1)
    return large.select("customer_id", "item", F.least("_p", "_q").alias("_low"), F.greatest("_p", "_q").alias("_high"), side.alias("side"))


def product_pair_copurchase(orders: DataFrame, min_customers: int = MIN_CUSTOMERS) -> DataFrame:
    """Pairs of products (a < b) bought by at least ``min_customers`` of the same customers."""
    baskets = basket_items(orders)
    items = numbered_keys(baskets, "product_id").select(F.col("_ord").alias("item"), "product_id")
    customers = baskets.select("customer_id").distinct().count()
    buckets = max(1, math.ceil(customers / CUSTOMERS_PER_BUCKET))
    indexed = baskets.join(broadcast_if_small(items), "product_id").select(
        "customer_id", "item", F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).alias("_bucket")
    )
    counter = _pair_counter()

    def count_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        return counter(pdf[["customer_id", "item"]])

    def count_parts(pdf: pd.DataFrame) -> pd.DataFrame:
        return counter(pdf[["customer_id", "item"]] if pdf["side"].isna().all() else pdf[["customer_id", "item", "side"]])

    large = materialize(split_baskets(indexed))
    small = indexed.join(broadcast_if_small(large.select("customer_id").distinct()), "customer_id", "left_anti")
    counted = materialize(
        small.groupBy("_bucket")
        .applyInPandas(count_bucket, PAIR_COUNTS)
        .unionByName(large.groupBy("customer_id", "_low", "_high").applyInPandas(count_parts, PAIR_COUNTS))
        .groupBy("a", "b")
        .agg(F.sum("customers").alias("customers"))
    )
    buyers = counted.where(F.col("a") == F.col("b")).select(F.col("a").alias("_item"), F.col("customers").alias("_buyers"))
    pairs = counted.where((F.col("a") < F.col("b")) & (F.col("customers") >= min_customers))
    names = broadcast_if_small(items)
    return (
        pairs.join(broadcast_if_small(buyers.withColumnRenamed("_item", "a").withColumnRenamed("_buyers", "buyers_a")), "a")
        .join(broadcast_if_small(buyers.withColumnRenamed("_item", "b").withColumnRenamed("_buyers", "buyers_b")), "b")
        .join(names.withColumnRenamed("item", "a").withColumnRenamed("product_id", "product_a"), "a")
        .join(names.withColumnRenamed("item", "b").withColumnRenamed("product_id", "product_b"), "b")
        .select("product_a", "product_b", "customers", "buyers_a", "buyers_b")
    )


# The same result in SQL (DuckDB over the raw tables).
PRODUCT_PAIR_COPURCHASE_SQL = q.with_orders_ctes(
    """b AS (
    SELECT DISTINCT customer_id, product_id FROM orders
    WHERE order_status = 'Completed' AND customer_id IS NOT NULL AND product_id IS NOT NULL
),
buyers AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS customers
    FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
    GROUP BY 1, 2
)""",
    """SELECT p.product_a, p.product_b, p.customers, ba.n AS buyers_a, bb.n AS buyers_b
FROM pairs p JOIN buyers ba ON ba.product_id = p.product_a JOIN buyers bb ON bb.product_id = p.product_b
WHERE p.customers >= 20""",
)
