"""Readers and writers: Parquet input tables, headed CSV files, raw CSV drop lines."""

from orderlens.sources.tables import (
    ShopTables,
    load_shop_tables,
    read_customers,
    read_feed_lines,
    read_order_rows,
    read_products,
    read_table,
)

__all__ = [
    "ShopTables",
    "load_shop_tables",
    "read_customers",
    "read_feed_lines",
    "read_order_rows",
    "read_products",
    "read_table",
]
