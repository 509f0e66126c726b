"""Headed CSV and versioned-table writes: complete or absent, never partial; verbatim text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderlens.sources.csv_files import write_and_read_back, write_headed_csv
from support import rows_of_spark


def test_new_and_replaced_folders(spark, tmp_path):
    target = str(tmp_path / "report")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_headed_csv(first, target)
    second = spark.createDataFrame([(3, "c")], "k int, v string")
    got = write_and_read_back(second, target)
    assert rows_of_spark(got) == [(3, "c")]
    assert not [n for n in os.listdir(tmp_path) if n.startswith("_staging")]


def test_failed_write_leaves_nothing(spark, tmp_path):
    target = str(tmp_path / "broken")
    # Made-up rows whose last value cannot be cast under ANSI rules, so the write fails mid-job.
    bad = spark.createDataFrame([("1",), ("x",)], "s string").select(F.col("s").cast("int").alias("n"))
    with pytest.raises(Exception):
        write_headed_csv(bad, target)
    assert not os.path.exists(target)
    assert not [n for n in os.listdir(tmp_path) if n.startswith("_staging")]


def test_failed_overwrite_keeps_the_earlier_report(spark, tmp_path):
    target = str(tmp_path / "report")
    write_headed_csv(spark.createDataFrame([(1, "a")], "k int, v string"), target)
    # Made-up rows whose last value cannot be cast, so the second write fails mid-job.
    bad = spark.createDataFrame([("1",), ("x",)], "s string").select(F.col("s").cast("int").alias("n"))
    with pytest.raises(Exception):
        write_headed_csv(bad, target)
    assert [tuple(r) for r in spark.read.option("header", True).csv(target).collect()] == [("1", "a")]


def test_text_round_trips_verbatim(spark, tmp_path):
    rows = [("  padded  ", 1), ("", 2), (None, 3), ('with "quotes", and comma', 4), ("x", None)]
    df = spark.createDataFrame(rows, "t string, n int")
    got = write_and_read_back(df, str(tmp_path / "text"))
    assert sorted(got.collect(), key=repr) == sorted(df.collect(), key=repr)
