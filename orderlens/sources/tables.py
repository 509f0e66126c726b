"""Typed readers for the shop's Parquet tables.

Each reader checks that every declared column is present (a missing column is an
error, never a silent null) and casts to the declared type. The casts are no-ops
when the files already carry those types, so Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas


class MissingColumnsError(ValueError):
    """A table lacks columns its declared schema requires."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns, in order and with the declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, schema: T.StructType, table: str = "table") -> DataFrame:
    return conform(spark.read.parquet(path), schema, table)


def _path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_order_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, _path(base_dir, "order_rows"), schemas.ORDER_ROWS, "order_rows")


def read_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, _path(base_dir, "shop_customers"), schemas.CUSTOMERS, "shop_customers")


def read_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, _path(base_dir, "shop_products"), schemas.PRODUCTS, "shop_products")


def read_feed_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, _path(base_dir, "order_feed_lines"), schemas.FEED_LINES, "order_feed_lines")


@dataclass(frozen=True)
class ShopTables:
    """The three analysis inputs, as lazy DataFrames."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def load_shop_tables(spark: SparkSession, base_dir: str) -> ShopTables:
    return ShopTables(
        orders=read_order_rows(spark, base_dir),
        customers=read_customers(spark, base_dir),
        products=read_products(spark, base_dir),
    )
