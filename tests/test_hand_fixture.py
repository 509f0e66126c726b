"""A hand-built shop with duplicates, negatives, nulls, orphans and a missing month.

Expected values are worked out by hand. The order rows are listed in arrival
order, which becomes their ingest_seq.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlens import schemas
from orderlens.operators.fact import fact_from_rows
from orderlens.plans import segments

D = Decimal

CUSTOMERS = [
    (1, "Customer_1", "New", "USA", dt.date(2024, 1, 1)),
    (2, "Customer_2", "Loyal", "UK", dt.date(2024, 2, 1)),
    (3, "Customer_3", "Returning", "USA", dt.date(2024, 3, 1)),
    (4, "Customer_4", "New", "India", dt.date(2024, 4, 1)),
    (5, "Customer_5", "Loyal", "UK", dt.date(2024, 5, 1)),
]
PRODUCTS = [
    (11, "Lamp", "Home", D("6.00"), D("10.00")),
    (12, "Phone", "Electronics", D("60.00"), D("100.00")),
    (13, "Lamp", "Fashion", D("12.00"), D("20.00")),
]
# order_id, date, customer, product, qty, price, discount, gross, net, status, flag, source
ORDERS = [
    (101, "2025-01-05", 1, 11, 2, "10", "0", "20", "20", "Completed", 1, "Organic"),
    (102, "2025-01-20", 2, 12, 1, "100", "0.1", "100", "90", "Completed", 1, "Paid"),
    (102, "2025-01-19", 2, 12, 5, "100", "0", "500", "500", "Completed", 1, "Paid"),
    (103, "2025-02-10", 1, 12, 3, "100", "0", "300", "300", "Completed", 1, "Email"),
    (104, "2025-02-15", 3, 13, -2, "20", "0", "-40", "-40", "Completed", 1, "Organic"),
    (105, "2025-03-03", 4, 11, 1, "10", "0", "10", "10", "Returned", 0, "Paid"),
    (105, "2025-03-04", 4, 11, 1, "10", "0", "10", "10", "Completed", 1, "Paid"),
    (106, "2025-04-02", 4, 13, 5, "20", "0.2", "100", "80", "Completed", 1, "Direct"),
    (107, "2025-04-09", 9, 99, 1, "50", "0", "50", "50", "Completed", 1, "Organic"),
    (108, "2025-04-12", 1, 11, 1, "10", "0", "10", None, "Completed", 1, "Email"),
    (109, "2025-04-30", 5, 12, 1, "100", "0", "100", "100", "Cancelled", 0, "Paid"),
]


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        (o, dt.date.fromisoformat(d), c, p, q, D(pr), D(di), D(g), None if n is None else D(n), s, f, src, i + 1,
         dt.datetime(2025, 5, 1, 0, 0, i), "hand.csv")
        for i, (o, d, c, p, q, pr, di, g, n, s, f, src) in enumerate(ORDERS)
    ]
    orders = spark.createDataFrame(rows, schemas.ORDER_ROWS)
    customers = spark.createDataFrame(CUSTOMERS, schemas.CUSTOMERS)
    products = spark.createDataFrame(PRODUCTS, schemas.PRODUCTS)
    return fact_from_rows(orders, customers, products).cache()


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_fact_rows(fact):
    assert fact.count() == 9
    first_102 = fact.where("order_id = 102").collect()[0]
    assert first_102["net_sales"] == D("90") and first_102["order_date"] == dt.date(2025, 1, 20)
    o104 = fact.where("order_id = 104").collect()[0]
    assert (o104["quantity"], o104["net_sales"], o104["gross_sales"]) == (0, D("0"), D("-40"))
    o107 = fact.where("order_id = 107").collect()[0]
    assert o107["country"] is None and o107["category"] is None and o107["profit"] is None


@pytest.mark.parametrize("single_task", [True, False])
def test_customer_segments(fact, single_task, monkeypatch):
    from orderlens.operators import ranking

    if not single_task:
        monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", 0)
    got = sorted(_rows(segments.customer_segments(fact)))
    assert got == [
        (1, 19, 3, 320.0, 4, 4, 4, 12, "High Value"),
        (2, 101, 1, 90.0, 1, 1, 3, 5, "Low Value"),
        (3, 75, 1, 0.0, 2, 1, 1, 4, "Low Value"),
        (4, 29, 1, 80.0, 3, 2, 2, 7, "Medium Value"),
        (9, 22, 1, 50.0, 4, 3, 1, 8, "Medium Value"),
    ]
