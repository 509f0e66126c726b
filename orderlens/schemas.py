"""Declared schemas of the shop's input tables and of the cleaned order table."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(5, 4)

# The twelve business columns of an order, in their published order.
ORDER_COLUMNS = [
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount_pct",
    "gross_sales",
    "net_sales",
    "order_status",
    "completed_order",
    "traffic_source",
]

ORDER_FIELDS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("discount_pct", RATE),
        T.StructField("gross_sales", MONEY),
        T.StructField("net_sales", MONEY),
        T.StructField("order_status", T.StringType()),
        T.StructField("completed_order", T.IntegerType()),
        T.StructField("traffic_source", T.StringType()),
    ]
)

# Order rows as landed by the loader: the order fields plus arrival metadata.
ORDER_ROWS = T.StructType(
    ORDER_FIELDS.fields
    + [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("segment_label", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("signup_date", T.DateType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("unit_cost", MONEY),
        T.StructField("unit_price", MONEY),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

CLEAN_ORDERS = T.StructType(ORDER_FIELDS.fields + [T.StructField("order_month", T.StringType())])

TABLE_SCHEMAS = {
    "order_rows": ORDER_ROWS,
    "shop_customers": CUSTOMERS,
    "shop_products": PRODUCTS,
    "order_feed_lines": FEED_LINES,
}
