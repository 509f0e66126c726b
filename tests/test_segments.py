"""RFM segmentation agrees with its SQL statement, including the distributed ranks."""

from __future__ import annotations

import pytest

from support import assert_same_rows, counting_reads, duck_for, table_dir
from orderlens import jobs
from orderlens.plans import segments

CASES = [
    (jobs.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    (jobs.segment_counts, segments.SEGMENT_COUNTS_SQL),
    (jobs.segment_revenue, segments.SEGMENT_REVENUE_SQL),
    (jobs.segment_by_country, segments.SEGMENT_BY_COUNTRY_SQL),
    (jobs.rfm_quartile_edges, segments.RFM_QUARTILE_EDGES_SQL),
    (jobs.spend_terciles, segments.SPEND_TERCILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_segments_match_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_migration_matches_sql(spark, folder):
    base = table_dir(folder)
    assert_same_rows(jobs.rfm_segment_migration(spark, base), duck_for(base), segments.RFM_SEGMENT_MIGRATION_SQL)


def test_migration_reads_the_orders_once(spark):
    # Made-up orders: customer 1 buys on days 1 and 100, customer 2 on day 100 only.
    rows = spark.createDataFrame([(1, 1, 1), (2, 1, 100), (3, 2, 100)], "order_id long, customer_id long, day int").selectExpr(
        "order_id", "customer_id", "date_add(date'2025-01-01', day) AS order_date",
        "'Completed' AS order_status", "CAST(10 AS decimal(18,2)) AS net_sales",
    )
    fact, reads = counting_reads(spark, rows, "order_id")
    moved = segments.rfm_segment_migration(fact, rows).collect()
    assert sum(r["customers"] for r in moved) == 2
    assert sum(r["customers"] for r in moved if r["before_segment"] == "None") == 1
    assert reads.value == 3


DISTRIBUTED = [
    (jobs.customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    (jobs.rfm_quartile_edges, segments.RFM_QUARTILE_EDGES_SQL),
    (jobs.spend_terciles, segments.SPEND_TERCILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", DISTRIBUTED, ids=[c[0].__name__ for c in DISTRIBUTED])
def test_distributed_ranks_match_sql(spark, folder, job, sql, monkeypatch):
    from orderlens.operators import ranking

    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
    base = table_dir(folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_churn_risk_matches_sql(spark, folder):
    base = table_dir(folder)
    assert_same_rows(jobs.customer_churn_risk(spark, base), duck_for(base), segments.CUSTOMER_CHURN_RISK_SQL)
