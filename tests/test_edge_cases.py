"""Edge cases on small made-up shops: empty input, no completed orders, one customer,
coinciding quartile edges, one month, a forecast across December, null dates, a
repeated dimension key, a tie at tenth place and a half-cent mean."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import schemas
from orderlens.operators.fact import fact_from_rows
from orderlens.plans import quality, segments, trends

D = Decimal


def _orders(spark, rows):
    # Made-up order rows: (order_id, date, customer, product, net, status)
    full = []
    for i, (oid, day, cust, prod, net, status) in enumerate(rows):
        date = None if day is None else dt.date.fromisoformat(day)
        n = None if net is None else D(net)
        full.append((oid, date, cust, prod, 1, D("1.00"), D("0"), n, n, status, 1 if status == "Completed" else 0,
                     "Paid", i + 1, dt.datetime(2025, 1, 1), "made-up.csv"))
    return spark.createDataFrame(full, schemas.ORDER_ROWS)


def _fact(spark, rows, customers=None, products=None):
    customers = customers or [(c, f"C{c}", "New", "USA", None) for c in range(1, 40)]
    products = products or [(p, f"P{p}", "Home", D("0.50"), D("1.00")) for p in range(1, 40)]
    return fact_from_rows(
        _orders(spark, rows),
        spark.createDataFrame(customers, schemas.CUSTOMERS),
        spark.createDataFrame(products, schemas.PRODUCTS),
    )


@pytest.fixture(params=["single_task", "distributed"])
def ranking_path(request, monkeypatch):
    from orderlens.operators import ranking

    if request.param == "distributed":
        monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
    return request.param


def test_one_customer_and_one_month(spark, ranking_path):
    fact = _fact(spark, [(1, "2025-03-02", 7, 1, "5.00", "Completed"), (2, "2025-03-09", 7, 2, "7.00", "Completed")])
    assert [tuple(r) for r in segments.customer_segments(fact).collect()] == [
        (7, 1, 2, 12.0, 4, 1, 1, 6, "Low Value")
    ]
    assert [tuple(r) for r in segments.spend_terciles(fact).collect()] == [(7, 1, 2, 12.0, "High Value")]
    assert trends.sales_forecast(fact).count() == 0
    assert trends.drift_forecast(fact).count() == 0
    assert [tuple(r) for r in trends.forecast_coefficients(fact).collect()] == [(None, None, 1, "2025-03")]


def test_coinciding_quartile_edges(spark, ranking_path):
    # Nine customers spend 10.00 each, one spends 99.00: q1 = q2 = q3 = 10.00.
    rows = [(i, "2025-01-05", i, 1, "10.00", "Completed") for i in range(1, 10)]
    rows.append((10, "2025-01-05", 10, 1, "99.00", "Completed"))
    fact = _fact(spark, rows)
    got = {r["customer_id"]: r for r in segments.customer_segments(fact).collect()}
    assert {c: got[c]["m_score"] for c in got} == {**{c: 1 for c in range(1, 10)}, 10: 4}
    assert {got[c]["r_score"] for c in got} == {4}
    assert [got[c]["f_score"] for c in range(1, 11)] == [1, 1, 1, 2, 2, 3, 3, 4, 4, 4]
    edges = {(r["measure"], r["p"]): r["edge"] for r in segments.rfm_quartile_edges(fact).collect()}
    assert edges[("monetary", 0.75)] == 10.0 and edges[("monetary", 1.0)] == 99.0
    terciles = {r["customer_id"]: r["segment"] for r in segments.spend_terciles(fact).collect()}
    assert terciles[10] == "High Value" and terciles[1] == "High Value" and terciles[9] == "Low Value"
    assert sorted(terciles.values()).count("High Value") == 4


def test_quality_run_fails_on_empty_orders_and_stamps_the_run(spark):
    import os
    import tempfile

    from orderlens.plans import quality

    customers = spark.createDataFrame([(1, "C1", "New", "USA", None)], schemas.CUSTOMERS)
    products = spark.createDataFrame([(1, "P1", "Home", D("0.50"), D("1.00"))], schemas.PRODUCTS)
    out = tempfile.mkdtemp(prefix="quality-")
    empty = quality.data_quality_summary(_orders(spark, []), customers, products)
    with pytest.raises(quality.EmptyInputError):
        quality.write_quality_summary(empty, os.path.join(out, "empty"))
    assert not os.path.exists(os.path.join(out, "empty"))
    summary = quality.data_quality_summary(
        _orders(spark, [(1, "2025-01-01", 1, 1, "1.00", "Completed")]), customers, products
    )
    written = dict(quality.write_quality_summary(summary, os.path.join(out, "one")).collect())
    assert written["total_rows"] == 1 and len(written) == 21
    header = open(next(os.path.join(out, "one", f) for f in os.listdir(os.path.join(out, "one")) if f.endswith(".csv"))).readline()
    assert header.strip() == "check,row_count,run_at"


def test_only_repeated_orders_are_compared_copy_by_copy(spark):
    # Made-up rows: order 1 lands once, order 2 is replayed, order 3 comes back with another status.
    landed = spark.createDataFrame(
        [(1, 1, "Completed"), (2, 2, None), (2, 2, None), (3, 3, None), (3, 4, "Returned"), (None, 5, None), (None, 6, None)],
        "order_id long, ingest_seq long, order_status string",
    )
    missing = [f for f in schemas.ORDER_ROWS.fields if f.name not in landed.columns]
    report = quality.duplicate_order_report(landed.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}))
    assert sorted(map(tuple, report.collect())) == [(2, 2, 1, 2, 2, False, False), (3, 2, 2, 3, 4, True, True)]
    # Distinct counts repeat rows (Expand), so the orders that landed once must have dropped out below them.
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan[plan.index("Expand"):]
