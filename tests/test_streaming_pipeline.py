"""The order streams, on made-up landing files, agree with the batch jobs on the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.cleaning import clean_sales
from orderlens.streaming import  pipeline
from support import rows_of_spark

D = Decimal


def _row(seq, order_id, day, status="Completed", net="10.00", landed=None, customer=7, product=2001, source="Paid"):
    # Made-up order rows for the test.
    loaded = landed or dt.datetime.combine(day, dt.time(12, 0)) + dt.timedelta(minutes=seq)
    flag = 1 if status == "Completed" else 0
    return (order_id, day, customer, product, 1, D("10.00"), D("0"), D("10.00"),
            None if net is None else D(net), status, flag, source, seq, loaded, "made-up.csv")


def _made_up_rows():
    d = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(6)]
    rows = [
        _row(1, 1, d[0]), _row(2, 2, d[0], net="-5.00"), _row(3, 3, d[0], status="Cancelled"),
        _row(4, 2, d[0], status="Returned"),                       # re-sent the same day
        _row(5, 4, d[1], customer=8), _row(5, 4, d[1], customer=8),  # exact replay
        _row(6, None, d[1]),                                        # no order id
        _row(7, 1, d[1], status="Returned"),                        # re-sent a day later
        _row(8, 5, d[2], net=None, source=None), _row(9, 6, d[3], product=None),
        _row(10, 7, d[0], landed=dt.datetime(2025, 1, 20, 9, 0)),   # lands 19 days late
        _row(11, 3, d[4], status="Completed"), _row(12, 8, d[5], customer=None),
        # Dated a year ahead; the next order lands after it and still counts for its own day.
        _row(13, 9, dt.date(2026, 1, 2), net="0.00", customer=None, landed=dt.datetime(2025, 1, 3, 1, 0)),
    ]
    return rows


def _write_landing(spark, rows, landing):
    df = spark.createDataFrame(rows, schemas.ORDER_ROWS).withColumn("arrival_day", F.date_format("loaded_at", "yyyy-MM-dd"))
    # One file per arrival day, rows in arrival order, file times in day order.
    df.repartition("arrival_day").sortWithinPartitions("ingest_seq").write.partitionBy("arrival_day").parquet(landing)
    stamp = time.time() - 1_000_000
    for i, day in enumerate(sorted(x for x in os.listdir(landing) if x.startswith("arrival_day="))):
        for name in os.listdir(os.path.join(landing, day)):
            os.utime(os.path.join(landing, day, name), (stamp + i, stamp + i))


@pytest.fixture(scope="module")
def streamed(spark):
    rows = _made_up_rows()
    root = tempfile.mkdtemp(prefix="streams-")
    landing = os.path.join(root, "landing")
    _write_landing(spark, rows, landing)
    paths = pipeline.StreamPaths(os.path.join(root, "out"))
    first = pipeline.start_clean(spark, landing, paths, max_files_per_trigger=1)
    deadline = time.time() + 120
    while time.time() < deadline and (first.lastProgress or {}).get("batchId", -1) < 1:
        time.sleep(0.1)
    first.stop()
    pipeline.await_all([pipeline.start_clean(spark, landing, paths, max_files_per_trigger=1)])
    products = spark.createDataFrame([(2001, "Lamp", "Home", D("5.00"), D("10.00"))], schemas.PRODUCTS)
    pipeline.await_all(pipeline.start_downstream(spark, landing, products, paths, max_files_per_trigger=1))
    batch = spark.createDataFrame(rows, schemas.ORDER_ROWS)
    return pipeline.StreamOutputs(spark, paths), batch


def test_clean_stream_equals_batch_cleaning(streamed):
    out, batch = streamed
    assert rows_of_spark(out.clean_orders()) == rows_of_spark(clean_sales(batch))


def test_kpi_totals(streamed):
    out, batch = streamed
    clean = clean_sales(batch)
    got = out.rollup("kpi_totals").collect()[0]
    assert got["orders"] == clean.count() == 9
    assert got["completed_orders"] == clean.where("order_status = 'Completed'").count()
    assert got["revenue"] == 50.0


def test_status_changes_and_late_rows(streamed):
    out, _ = streamed
    changes = sorted((r["order_id"], r["first_status"], r["new_status"]) for r in out.status_changes().collect())
    assert changes == [(1, "Completed", "Returned"), (2, "Completed", "Returned"), (3, "Cancelled", "Completed")]
    late = [(r["order_id"], r["delay_days"]) for r in out.late_arrivals().collect()]
    assert late == [(7, 19)]
    daily = {r["order_date"]: r for r in out.rollup("daily_revenue").collect()}
    assert daily[dt.date(2025, 1, 1)]["late_orders"] == 1


def test_days_close_by_arrival_time(streamed):
    out, _ = streamed
    closed = {r["order_date"]: r["orders"] for r in out.closed_days().collect()}
    # The latest row lands on 20 January, so every day up to the sixth is closed and the order of 2026 is not.
    assert closed == {dt.date(2025, 1, day): n for day, n in ((1, 2), (2, 1), (3, 1), (4, 1), (6, 1))}
    assert [r["order_id"] for r in out.late_orders().collect()] == [7]


def test_arrival_volume_counts_every_landed_row(streamed):
    out, batch = streamed
    volume = out.arrival_volume().agg(F.sum("rows"), F.sum("new_orders"), F.sum("late_rows")).first()
    assert tuple(volume) == (batch.count(), 9, 1)


def test_state_per_order_is_kept_off_the_heap(spark, tmp_path):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.unset(key)
    try:
        landing = str(tmp_path / "landing")
        _write_landing(spark, _made_up_rows(), landing)
        query = pipeline.start_clean(spark, landing, pipeline.StreamPaths(str(tmp_path / "out")))
        pipeline.await_all([query])
        metrics = query.lastProgress["stateOperators"][0]["customMetrics"]
        assert any(name.startswith("rocksdb") for name in metrics)
        assert spark.conf.get(key, None) is None
    finally:
        if before is not None:
            spark.conf.set(key, before)


def test_small_state_takes_few_partitions(spark, streamed):
    outputs, _ = streamed

    def partitions(name):
        state = os.path.join(outputs.paths.checkpoint(name), "state", "0")
        return sum(folder.isdigit() for folder in os.listdir(state))

    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert usual > pipeline.SMALL_STATE_PARTITIONS
    assert {partitions(name) for name in pipeline.SMALL_STATE} == {pipeline.SMALL_STATE_PARTITIONS}
    assert partitions("customer_totals") == usual


def test_a_raw_row_query_runs_alone(spark, tmp_path):
    landing = str(tmp_path / "landing")
    _write_landing(spark, _made_up_rows(), landing)
    paths = pipeline.StreamPaths(str(tmp_path / "out"))
    started = pipeline.start_downstream(spark, landing, None, paths, only={"late_arrivals"})
    pipeline.await_all(started)
    assert [query.name for query in started] == ["late_arrivals"]
    assert [r["order_id"] for r in pipeline.StreamOutputs(spark, paths).late_arrivals().collect()] == [7]
    with pytest.raises(ValueError, match="no such order stream: late_arrival$"):
        pipeline.start_downstream(spark, landing, None, paths, only={"late_arrival"})
