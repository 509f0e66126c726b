"""The order fact table: cleaned orders with customer and product attributes.

Both joins are left equi-joins on the raw key: an unknown or null key keeps the
order with null attributes, and a key repeated in a dimension multiplies the
order once per matching row (so order counts downstream are distinct counts).
A dimension is broadcast below a checked row count. Above it (the customer
dimension grows with the business) the few customers that hold a large share of
orders, such as the guest-checkout account, are joined by a broadcast of their
own rows and only the other orders are shuffled against the dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.operators.cleaning import clean_sales
from orderlens.operators.joins import DEFAULT_BROADCAST_ROWS, left_join_dimension

CUSTOMER_ATTRIBUTES = ["customer_id", "country", "segment_label"]
PRODUCT_ATTRIBUTES = ["product_id", "product_name", "category", "unit_cost"]

FACT_COLUMNS = schemas.ORDER_COLUMNS + [
    "order_month",
    "country",
    "segment_label",
    "product_name",
    "category",
    "unit_cost",
    "profit",
]

PROFIT = T.DecimalType(38, 2)


def join_customers(
    orders: DataFrame, customers: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, key_rows: DataFrame | None = None
) -> DataFrame:
    dimension = customers.select(*CUSTOMER_ATTRIBUTES)
    return left_join_dimension(orders, dimension, "customer_id", max_broadcast_rows, key_rows=key_rows)


def join_products(
    orders: DataFrame, products: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, key_rows: DataFrame | None = None
) -> DataFrame:
    dimension = products.select(*PRODUCT_ATTRIBUTES)
    return left_join_dimension(orders, dimension, "product_id", max_broadcast_rows, key_rows=key_rows)


def order_profit(fact: DataFrame) -> DataFrame:
    """profit = net_sales - unit_cost * quantity, unrounded; null if any part is null."""
    profit = F.col("net_sales") - F.col("unit_cost") * F.col("quantity")
    return fact.withColumn("profit", profit.cast(PROFIT))


def build_fact(
    clean: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    key_rows: DataFrame | None = None,
) -> DataFrame:
    """Join cleaned orders to both dimensions and add profit; 19 columns.

    ``key_rows`` are the rows that the orders were cleaned from, in which keys that hold many orders are looked for.
    """
    key_rows = clean if key_rows is None else key_rows
    joined = join_customers(clean, customers, max_broadcast_rows, key_rows)
    return order_profit(join_products(joined, products, max_broadcast_rows, key_rows)).select(*FACT_COLUMNS)


def fact_from_rows(rows: DataFrame, customers: DataFrame, products: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Raw order rows to fact rows: clean, then join."""
    return build_fact(clean_sales(rows), customers, products, max_broadcast_rows, key_rows=rows)


def completed(fact: DataFrame) -> DataFrame:
    """Rows whose status is exactly 'Completed'."""
    return fact.where(F.col("order_status") == "Completed")
