"""Test helpers: a local Spark session, DuckDB views over a table folder, row comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from orderlens.session import build_session

TABLES = ("order_rows", "shop_customers", "shop_products", "order_feed_lines")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """A folder under TEST_DATA_DIR, such as 'sf0.01'."""
    return os.path.join(data_root(), name)


def make_spark() -> SparkSession:
    session = build_session(
        app_name="orderlens-tests",
        master="local[8]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g", "spark.sql.shuffle.partitions": "8"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-tests-"))
    return session


def counting_reads(spark: SparkSession, df, column: str):
    """The rows, and a counter of how often a value of the (whole-number) column is computed."""
    reads = spark.sparkContext.accumulator(0)

    def read(value):
        reads.add(1)
        return value

    return df.withColumn(column, F.udf(read, "long").asNondeterministic()(column)), reads


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "as_tuple") and not isinstance(v, (int, float)):
        return round(float(v), 6)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same_rows(df, con, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6), (a, b)
            else:
                assert x == y, (a, b)
