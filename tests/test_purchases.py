"""Purchase histories and revenue views against SQL and plain Python."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict

import pytest

from orderlens import jobs
from orderlens.plans import purchases, revenue
from support import assert_same_rows, duck_for, rows_of_spark, table_dir

CASES = [
    (jobs.buying_sessions, purchases.BUYING_SESSIONS_SQL),
    (jobs.time_to_second_order, purchases.TIME_TO_SECOND_ORDER_SQL),
    (jobs.price_in_force, purchases.PRICE_IN_FORCE_SQL),
    (jobs.revenue_cube, revenue.REVENUE_CUBE_SQL),
    (jobs.revenue_anomalies, revenue.REVENUE_ANOMALIES_SQL),
    (jobs.revenue_restatement, revenue.REVENUE_RESTATEMENT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=lambda x: getattr(x, "__name__", ""))
def test_jobs_match_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)


START = datetime.date(2025, 1, 1)


def sold(spark, rows):
    """Completed orders from (customer, day, product)."""
    named = [(i, c, START + datetime.timedelta(d) if d is not None else None, p, "Completed") for i, (c, d, p) in enumerate(rows)]
    return spark.createDataFrame(named, "order_id long, customer_id long, order_date date, product_id long, order_status string")


def followed(days, pattern) -> bool:
    """Whether the pattern's products were bought on later and later days."""
    after = -1
    for product in pattern:
        after = min((d for d, p in days if p == product and d > after), default=None)
        if after is None:
            return False
    return True


def test_patterns_match_plain_search(spark):
    rng = random.Random(4)
    rows = [(c, rng.randint(0, 12), rng.choice([1, 1, 2, 3, 4, 5])) for c in range(40) for _ in range(rng.randint(3, 12))]
    rows += [(99, d, p) for d in range(13) for p in range(1, 6)] + [(None, 1, 1), (5, None, 2), (5, 3, None)]
    histories = defaultdict(list)
    for c, d, p in rows:
        if None not in (c, d, p):
            histories[c].append((d, p))
    expected, level = Counter(), [(p,) for p in range(1, 6)]
    while level:
        found = {s: sum(followed(days, s) for days in histories.values()) for s in level}
        expected.update({s: n for s, n in found.items() if n >= 10})
        level = [(*s, p) for s, n in found.items() if n >= 10 for p in range(1, 6)]
    wanted = [(",".join(map(str, s[:-1])), s[-1], n, expected[s[:-1]], round(100 * n / expected[s[:-1]], 6)) for s, n in expected.items() if len(s) > 1]
    assert rows_of_spark(purchases.next_purchase_patterns(sold(spark, rows))) == sorted(wanted, key=repr)
    assert max(map(len, expected)) > 2
    assert purchases.next_purchase_patterns(sold(spark, rows[:3])).count() == 0


def test_waiting_shares_of_a_hand_worked_case(spark):
    # Four customers: back after 2 and 5 days, waiting for 3 and 10 days.
    rows = [(1, 0, 1), (1, 0, 2), (1, 2, 1), (2, 1, 1), (2, 6, 1), (3, 7, 1), (4, 0, 1), (None, 10, 1)]
    got = [tuple(r) for r in purchases.time_to_second_order(sold(spark, rows)).orderBy("days").collect()]
    assert got == [(2, 4, 1, 0.75), (5, 2, 1, 0.375)]
