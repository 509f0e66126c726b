"""Product pairs bought together agree with a plain SQL self-join count."""

from __future__ import annotations

import pandas as pd
import pytest

from orderlens import jobs
from orderlens.plans import baskets
from support import assert_same_rows, duck_for, table_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_pairs_match_sql(spark, folder, monkeypatch):
    base = table_dir(folder)
    # Small buckets so that many grouped tasks contribute to each pair.
    monkeypatch.setattr(baskets, "CUSTOMERS_PER_BUCKET", 300)
    assert_same_rows(jobs.product_pair_copurchase(spark, base), duck_for(base), baskets.PRODUCT_PAIR_COPURCHASE_SQL)


def test_large_baskets_are_counted_in_parts(spark, monkeypatch):
    base = table_dir("sf0.01")
    monkeypatch.setattr(baskets, "BASKET_PART", 25)
    monkeypatch.setattr(baskets, "PAIRS_AT_ONCE", 50)
    assert_same_rows(jobs.product_pair_copurchase(spark, base), duck_for(base), baskets.PRODUCT_PAIR_COPURCHASE_SQL)


def test_bucket_counting_by_hand():
    # Made-up baskets: customer 1 buys items 0, 1, 2; customer 2 buys 1, 2; customer 3 buys 2.
    rows = pd.DataFrame({"customer_id": [1, 1, 1, 2, 2, 3], "item": [0, 1, 2, 1, 2, 2]})
    got = {(r.a, r.b): r.customers for r in baskets.count_pairs_in_bucket(rows).itertuples()}
    assert got == {(0, 0): 1, (1, 1): 2, (2, 2): 3, (0, 1): 1, (0, 2): 1, (1, 2): 2}
