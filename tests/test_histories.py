"""Order history, input profiles and win-back reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.operators import ranking, rfm
from orderlens.plans import histories, inputs, winback
from support import assert_same_rows, counting_reads, duck_for, table_dir

CASES = [
    (jobs.order_versions, histories.ORDER_VERSIONS_SQL),
    (jobs.monthly_revenue_development, histories.MONTHLY_REVENUE_DEVELOPMENT_SQL),
    (jobs.revenue_change_drivers, histories.REVENUE_CHANGE_DRIVERS_SQL),
    (jobs.input_profile, inputs.INPUT_PROFILE_SQL),
    (jobs.customer_master, inputs.CUSTOMER_MASTER_SQL),
    (jobs.acquisition_source_value, winback.ACQUISITION_SOURCE_VALUE_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reactivation_matches_each_months_segments(spark, folder):
    base = table_dir(folder)
    months = [f"2025-{m:02d}" for m in range(1, 13)]
    sql = "\nUNION ALL\n".join(f"SELECT * FROM ({winback.reactivation_of_month_sql(m)})" for m in months)
    assert_same_rows(jobs.customer_reactivation(spark, base), duck_for(base), sql)


def test_reactivation_ranks_the_customers_of_all_months_together(spark, monkeypatch):
    scored = []
    score = rfm.score
    monkeypatch.setattr(rfm, "score", lambda *args, **named: scored.append(1) or score(*args, **named))
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
    base = table_dir("sf0.01")
    months = [f"2025-{m:02d}" for m in range(1, 13)]
    sql = "\nUNION ALL\n".join(f"SELECT * FROM ({winback.reactivation_of_month_sql(m)})" for m in months)
    assert_same_rows(jobs.customer_reactivation(spark, base), duck_for(base), sql)
    assert len(scored) == 1


@pytest.mark.parametrize("one_task_rows", [0, 1_000_000])
def test_profile_counts_a_column_once(spark, monkeypatch, one_task_rows):
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", one_task_rows)
    rows = spark.createDataFrame([(1,), (1,), (1,), (4,), (6,), (None,), (9,)], "x long")
    table, reads = counting_reads(spark, rows, "x")
    (profile,) = inputs.input_profile({"made_up": table}).collect()
    assert (profile["rows"], profile["nulls"], profile["distinct_values"], profile["median"]) == (7, 1, 4, 2.5)
    assert reads.value == 7


def test_master_settles_spelling_and_sets_conflicts_aside(spark):
    # Made-up customers: one spelled in several ways, one with two countries.
    rows = [
        (1, " Ann ", "NEW", "usa", None),
        (1, "Ann", None, "USA ", None),
        (2, "Bo", "Loyal", "Germany", None),
        (2, "Bo", "Loyal", "Deutschland", None),
    ]
    customers = spark.createDataFrame(
        rows, "customer_id long, customer_name string, segment_label string, country string, signup_date date"
    )
    master = inputs.customer_master(customers)
    assert sorted(map(tuple, master.collect())) == [(1, "Ann", "New", "USA", None, 0), (2, "Bo", "Loyal", None, None, 1)]
    again = inputs.customer_master(master.drop("conflicts"))
    assert {r["conflicts"] for r in again.collect()} == {0}
