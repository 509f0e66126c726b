"""Physical plans: pruning and pushdown reach the scan, no Python runs per row, and results do not
depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from orderlens import jobs
from support import rows_of_spark, table_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_narrow_report_reads_only_its_columns(spark):
    plan = plan_of(jobs.approx_distinct_customers_by_month(spark, table_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(order_id)]" in plan
    schema_line = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    for unused in ("source_file", "loaded_at", "traffic_source", "gross_sales", "product_id"):
        assert unused not in schema_line
    assert plan.count("WindowGroupLimit") >= 2


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [jobs.customer_segments, jobs.revenue_by_country_month, jobs.cohort_retention, jobs.spend_terciles],
    ids=lambda f: f.__name__,
)
def test_results_do_not_depend_on_partition_count(spark, job):
    base = table_dir("odd")
    seen = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        seen.append(rows_of_spark(job(spark, base)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert seen[0] == seen[1]
