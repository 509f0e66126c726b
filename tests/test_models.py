"""Model jobs: a converged clustering, better-than-chance held-out quality, valid recommendations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import table_dir
from orderlens import jobs
from orderlens.sources.tables import load_shop_tables


def test_repeat_model_beats_chance_on_held_out_customers(spark):
    scores = jobs.repeat_purchase_model(spark, table_dir("sf0.01"))
    row = scores.agg(F.max("holdout_auc"), F.min("repeat_probability"), F.max("repeat_probability"), F.count("*")).collect()[0]
    assert row[0] > 0.55
    assert 0.0 <= row[1] <= row[2] <= 1.0
    assert row[3] == scores.select("customer_id").distinct().count()


def _known_customers(spark, base):
    t = load_shop_tables(spark, base)
    ids = t.customers.select("customer_id").union(t.orders.select("customer_id")).where("customer_id IS NOT NULL")
    return sorted(r[0] for r in ids.distinct().collect())


@pytest.mark.parametrize("job", [jobs.repeat_purchase_model, jobs.customer_value_regression])
def test_every_known_customer_is_scored_once(spark, job):
    base = table_dir("odd")
    assert sorted(r["customer_id"] for r in job(spark, base).collect()) == _known_customers(spark, base)


def test_value_model_beats_the_mean_on_held_out_customers(spark):
    scores = jobs.customer_value_regression(spark, table_dir("sf0.01"))
    row = scores.agg(F.max("holdout_rmse"), F.max("baseline_rmse"), F.min("predicted_spend_90d")).collect()[0]
    assert row[0] < row[1]
    assert row[2] >= 0.0
