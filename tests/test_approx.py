"""Approximate reports stay within their stated error bounds of exact answers."""

from __future__ import annotations

import math

import pytest

from support import duck_for, table_dir
from orderlens import jobs
from orderlens.plans import duckdb_sql as q
from orderlens.plans import segments

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, folder):
    base = table_dir(folder)
    exact = dict(
        duck_for(base).execute(
            q.with_orders(
                "SELECT order_month, count(DISTINCT customer_id) FROM orders WHERE order_status = 'Completed' "
                "AND order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1"
            )
        ).fetchall()
    )
    got = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters(spark, folder):
    base = table_dir(folder)
    counts = dict(
        duck_for(base).execute(
            q.with_orders(
                "SELECT product_id, count(*) FROM orders WHERE order_status = 'Completed' AND product_id IS NOT NULL GROUP BY 1"
            )
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r["product_id"]: r for r in jobs.approx_top_products(spark, base).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, r in got.items():
        assert abs(r["orders"] - counts[p]) <= 0.001 * n
        assert math.isclose(r["share_pct"], r["orders"] / n * 100)


def _rank_bounds(values, p):
    values = sorted(values)
    n = len(values)
    lo = max(1, math.ceil(n * (p - 0.01)))
    hi = min(n, math.ceil(n * (p + 0.01)))
    return values[lo - 1], values[hi - 1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_median_and_p90_rank_error(spark, folder):
    base = table_dir(folder)
    con = duck_for(base)
    rows = con.execute(q.with_fact("SELECT category, CAST(net_sales AS DOUBLE) FROM done WHERE net_sales IS NOT NULL")).fetchall()
    by_cat = {}
    for cat, v in rows:
        by_cat.setdefault(cat, []).append(v)
    got = {r["category"]: r for r in jobs.approx_median_order_value_by_category(spark, base).collect()}
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        assert got[cat]["orders"] == len(values)
        for p, col in ((0.5, "median"), (0.9, "p90")):
            lo, hi = _rank_bounds(values, p)
            assert lo - 1e-9 <= got[cat][col] <= hi + 1e-9


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_rfm_edges_rank_error(spark, folder):
    base = table_dir(folder)
    con = duck_for(base)
    metrics = con.execute(
        q.with_fact_ctes(segments._METRICS.strip().rstrip(","), "SELECT recency, frequency, CAST(monetary AS DOUBLE) FROM metrics")
    ).fetchall()
    got = {(r["measure"], r["p"]): r["edge"] for r in jobs.approx_rfm_quartile_edges(spark, base).collect()}
    assert len(got) == 9
    for i, m in enumerate(("recency", "frequency", "monetary")):
        values = [row[i] for row in metrics if row[i] is not None]
        for p in (0.25, 0.5, 0.75):
            lo, hi = _rank_bounds(values, p)
            assert lo - 1e-9 <= got[(m, p)] <= hi + 1e-9
