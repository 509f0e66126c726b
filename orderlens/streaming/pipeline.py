"""Wiring of the order streams: where each query keeps its output and checkpoint.

``start_clean`` runs the clean layer over a landing folder. ``start_downstream``
starts the queries that read the raw landing rows or the clean table; the
status-change query looks first arrivals up in the clean table, so it trails
the clean layer. Each query
has its own checkpoint folder, so any of them can be stopped and restarted
independently; with ``available_now`` a run processes what has landed and stops.
``StreamOutputs`` reads the current results back as batch DataFrames.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlens import schemas
from orderlens.streaming import closing, orders, rollups
from orderlens.streaming.tables import BATCH, KeyedTable, read_batches

# Keyed roll-ups: (name, keys, builder over the clean stream, reader of the keyed table).
ROLLUPS = {
    "kpi_totals": ([], rollups.kpi_totals, rollups.read_kpi_totals),
    "monthly_revenue": (["order_month"], rollups.monthly_revenue, rollups.read_monthly_revenue),
    "conversion_by_source": (["traffic_source"], rollups.conversion_by_source, rollups.read_conversion_by_source),
    "customer_totals": (["customer_id"], rollups.customer_totals, rollups.read_customer_totals),
    "daily_revenue": (["order_date"], rollups.daily_revenue, rollups.read_daily_revenue),
}
# Queries over the landing rows that do not look at the clean table.
RAW_QUERIES = {"late_arrivals", "hourly_rows"}


@dataclass(frozen=True)
class StreamPaths:
    """Folder layout of one deployment of the order streams."""

    root: str

    def table(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


# For state that holds a row per order or customer: kept in RocksDB, off the JVM heap and within a fixed share of
# memory. Each batch saves its changes only, and puts do not look up a key just to count rows.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
LARGE_STATE = {"clean_orders", "customer_totals", "late_arrivals"}
# State of a row per month, day, hour or traffic source: each partition costs more to open and save than its rows do.
SMALL_STATE = {"monthly_revenue", "conversion_by_source", "daily_revenue", "hourly_rows", "hourly_new_orders"}
SMALL_STATE_PARTITIONS = 4


@contextmanager
def _state_settings(spark: SparkSession, name: str) -> Iterator[None]:
    """Settings for a query started inside, which keeps them.

    Those that the session has made itself stand, except that small state takes few partitions.
    """
    wanted = LARGE_STATE_CONF if name in LARGE_STATE else {}
    added = {key: value for key, value in wanted.items() if spark.conf.get(key, None) is None}
    if name in SMALL_STATE:
        usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
        added["spark.sql.shuffle.partitions"] = str(min(SMALL_STATE_PARTITIONS, usual))
    before = {key: spark.conf.get(key, None) for key in added}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_clean(
    spark: SparkSession,
    landing_dir: str,
    paths: StreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append first arrivals to the clean table, and each day to the closed-day table once its window has closed."""
    stream = orders.first_arrivals_stream(orders.order_row_stream(spark, landing_dir, max_files_per_trigger))
    append_new = orders.NewFirstArrivals(paths.table("clean_orders"))
    close_days = closing.DayCloser(paths.table("clean_orders"), paths.table("open_days"), paths.table("closed_days"))

    def commit(touched: DataFrame, batch_id: int) -> None:
        append_new(touched, batch_id)
        close_days(touched.sparkSession, batch_id)

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit)
        .option("checkpointLocation", paths.checkpoint("clean_orders"))
    )
    with _state_settings(spark, "clean_orders"):
        return _trigger(writer, available_now, interval).queryName("clean_orders").start()


def _upsert_into(path: str, keys: list[str]):
    table = KeyedTable(path, keys)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return upsert


def start_downstream(
    spark: SparkSession,
    landing_dir: str,
    products: DataFrame,
    paths: StreamPaths,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    only: Collection[str] | None = None,
) -> list[StreamingQuery]:
    """Start the raw-row queries and the roll-ups of the clean table, or only those named.

    The queries in ``RAW_QUERIES`` read the landing rows alone and need no clean table.
    """
    started = []

    def clean() -> DataFrame:
        return orders.clean_table_stream(spark, paths.table("clean_orders"), max_files_per_trigger)

    def raw() -> DataFrame:
        return orders.order_row_stream(spark, landing_dir, max_files_per_trigger)

    def appended(df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").outputMode("append").option("path", paths.table(name))

    def upserted(df: DataFrame, name: str, keys: list[str]) -> DataStreamWriter:
        return df.writeStream.outputMode("update").foreachBatch(_upsert_into(paths.table(name), keys))

    def status_changes(name: str) -> DataStreamWriter:
        return raw().writeStream.foreachBatch(orders.StatusChangesBatch(paths.table("clean_orders"), paths.table(name)))

    writers: dict[str, Callable[[str], DataStreamWriter]] = {
        name: lambda name, keys=keys, build=build: upserted(build(clean()), name, keys)
        for name, (keys, build, _) in ROLLUPS.items()
    } | {
        "revenue_by_category": lambda name: upserted(rollups.revenue_by_category(clean(), products), name, ["category"]),
        "late_orders": lambda name: appended(rollups.late_orders(clean()), name),
        "late_arrivals": lambda name: appended(orders.late_arrivals_stream(raw()), name),
        "hourly_rows": lambda name: upserted(orders.hourly_arrivals_stream(raw()), name, ["window_start"]),
        "hourly_new_orders": lambda name: upserted(orders.hourly_new_orders_stream(clean()), name, ["window_start"]),
        "status_changes": status_changes,
    }
    if unknown := set(only or ()) - set(writers):
        raise ValueError(f"no such order stream: {', '.join(sorted(unknown))}")
    for name, writer in writers.items():
        if only is None or name in only:
            query = writer(name).option("checkpointLocation", paths.checkpoint(name)).queryName(name)
            with _state_settings(spark, name):
                started.append(_trigger(query, available_now, interval).start())
    return started


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


class StreamOutputs:
    """Current results of the order streams, read as batch DataFrames."""

    def __init__(self, spark: SparkSession, paths: StreamPaths):
        self.spark = spark
        self.paths = paths

    def _keyed(self, name: str, keys: list[str]) -> DataFrame | None:
        return KeyedTable(self.paths.table(name), keys).current(self.spark)

    def clean_orders(self) -> DataFrame:
        return read_batches(self.spark, self.paths.table("clean_orders")).select(*schemas.CLEAN_ORDERS.names)

    def status_changes(self) -> DataFrame:
        return read_batches(self.spark, self.paths.table("status_changes")).select(*orders.STATUS_CHANGE_COLUMNS)

    def rollup(self, name: str) -> DataFrame:
        keys, _, read = ROLLUPS[name]
        return read(self._keyed(name, keys))

    def revenue_by_category(self) -> DataFrame:
        return rollups.read_revenue_by_category(self._keyed("revenue_by_category", ["category"]))

    def closed_days(self) -> DataFrame:
        return closing.read_closed_days(self.spark, self.paths.table("closed_days"))

    def late_orders(self) -> DataFrame:
        return self.spark.read.parquet(self.paths.table("late_orders"))

    def late_arrivals(self) -> DataFrame:
        return self.spark.read.parquet(self.paths.table("late_arrivals"))

    def arrival_volume(self) -> DataFrame:
        rows = self._keyed("hourly_rows", ["window_start"])
        new = self._keyed("hourly_new_orders", ["window_start"])
        return rows.join(new, "window_start", "left").select(
            "window_start", "rows", F.coalesce("new_orders", F.lit(0)).cast("long").alias("new_orders"), "late_rows"
        )


def batches_committed(spark: SparkSession, paths: StreamPaths, name: str) -> int:
    df = read_batches(spark, paths.table(name))
    return 0 if df is None else df.select(BATCH).distinct().count()
