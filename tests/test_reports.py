"""The standard reports agree with their SQL statements on real and deliberately odd tables."""

from __future__ import annotations

import pytest

from support import  table_dir
from orderlens import jobs


def test_top_per_group_plans_a_group_limit(spark):
    plan = jobs.top_customers_per_country(spark, table_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_cleaning_is_idempotent(spark):
    from orderlens.operators.cleaning import clean_sales
    from support import rows_of_spark

    once = jobs.clean_sales(spark, table_dir("odd"))
    again = clean_sales(once.withColumn("ingest_seq", once["order_id"]))
    assert rows_of_spark(again.select(*once.columns)) == rows_of_spark(once)


def test_fact_without_broadcasts_is_the_same(spark):
    from orderlens.operators.fact import fact_from_rows
    from orderlens.sources.tables import load_shop_tables
    from support import rows_of_spark

    t = load_shop_tables(spark, table_dir("odd"))
    broadcast = fact_from_rows(t.orders, t.customers, t.products)
    # Both dimensions exceed a bound of 1000 rows: one shuffle join each, with hot and null keys spread by a salt.
    split = fact_from_rows(t.orders, t.customers, t.products, max_broadcast_rows=1000)
    from test_plans import plan_of

    assert "Union" not in plan_of(split) and "_salt" in plan_of(split)
    assert rows_of_spark(split) == rows_of_spark(broadcast)
    plain = fact_from_rows(t.orders, t.customers, t.products, max_broadcast_rows=1)
    assert rows_of_spark(plain) == rows_of_spark(broadcast)


def test_hot_keys_are_bounded(spark):
    from orderlens.operators.joins import hot_keys
    from orderlens.sources.tables import read_order_rows

    rows = read_order_rows(spark, table_dir("sf0.01"))
    assert hot_keys(rows, "customer_id", 0.05) == [10001]
    assert hot_keys(rows.limit(0), "customer_id") == []


def test_large_dimensions_do_not_repeat_the_deduplication(spark):
    from orderlens.operators.fact import fact_from_rows
    from orderlens.sources.tables import load_shop_tables
    from test_plans import plan_of

    t = load_shop_tables(spark, table_dir("sf0.01"))
    plan = plan_of(fact_from_rows(t.orders, t.customers, t.products, max_broadcast_rows=1))
    scans = [line for line in plan.splitlines() if line.startswith("Location") and "order_rows" in line]
    assert len(scans) == 1 and plan.count("Arguments: hashpartitioning(order_id#") == 1


def test_broadcasts_are_bounded_by_bytes(spark):
    from orderlens.operators.joins import fits_broadcast

    names = spark.createDataFrame([(i, "x" * 1000) for i in range(100)], "id long, name string")
    assert fits_broadcast(names, 100, 110_000) and not fits_broadcast(names, 100, 100_000) and not fits_broadcast(names, 99)
