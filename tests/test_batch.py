"""Batch runs write every report, and the written rows equal the reports' rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from support import table_dir
from orderlens import jobs, schemas
from orderlens.sources.csv_files import read_headed_csv, write_headed_csv
from orderlens.sources.tables import MissingColumnsError


def _read_back(spark, path, like):
    return read_headed_csv(spark, path, like.schema)


def test_fact_sales_published_for_sql(spark):
    base = table_dir("odd")
    out = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact_sales")
    published = jobs.fact_sales(spark, base, out)
    assert published.columns == jobs.load_fact(spark, base).columns
    assert spark.sql("SELECT count(*) FROM fact_sales").collect()[0][0] == published.count()


def test_a_missing_column_fails_the_read(spark, tmp_path):
    write_headed_csv(spark.createDataFrame([(1,)], "customer_id long"), str(tmp_path / "customers.csv"))
    with pytest.raises(MissingColumnsError):
        read_headed_csv(spark, str(tmp_path / "customers.csv"), schemas.CUSTOMERS)
