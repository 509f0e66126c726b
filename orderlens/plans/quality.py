"""Data-quality reports over the landed order rows and the dimensions.

These read the raw rows (before cleaning) so that replays, re-sent copies,
negative amounts, unknown keys and nonstandard text can be counted and listed.
A landed row is identified by (order_id, ingest_seq): the loader gives every
arrival its own sequence number, and rows sharing both are exact replays. So
"distinct rows" is a deduplication on those two keys, not a shuffle of every
column.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens import schemas
from orderlens.operators.cleaning import first_arrival
from orderlens.operators.joins import broadcast_if_small, left_join_dimension
from orderlens.session import materialize
from orderlens.sources.csv_files import write_and_read_back

# Status and traffic-source spellings that count as standard.
STANDARD_STATUSES = ("Completed", "Cancelled", "Returned")
STANDARD_SOURCES = ("Organic", "Paid", "Email", "Direct", "Referral")

NULL_CHECKED = (
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "discount_pct",
    "net_sales",
    "order_status",
    "completed_order",
    "traffic_source",
)
NEGATIVE_CHECKED = ("quantity", "unit_price", "discount_pct", "net_sales")

ALL_ROW_COLUMNS = [f.name for f in schemas.ORDER_ROWS.fields]


class EmptyInputError(RuntimeError):
    """The order table holds no rows."""


def data_quality_summary(rows: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One (check, row_count) row per check; 21 checks."""
    known_c = customers.select("customer_id").distinct().withColumn("_kc", F.lit(1))
    known_p = products.select("product_id").distinct().withColumn("_kp", F.lit(1))
    flagged = left_join_dimension(left_join_dimension(rows, known_c, "customer_id"), known_p, "product_id")
    counts = [F.count(F.lit(1)).alias("total_rows")]
    counts += [F.count(F.when(F.col(c).isNull(), 1)).alias(f"null_{c}") for c in NULL_CHECKED]
    counts += [F.count(F.when(F.col(c) < 0, 1)).alias(f"negative_{c}") for c in NEGATIVE_CHECKED]
    counts += [
        F.count(F.when(F.col("customer_id").isNotNull() & F.col("_kc").isNull(), 1)).alias("unknown_customer"),
        F.count(F.when(F.col("product_id").isNotNull() & F.col("_kp").isNull(), 1)).alias("unknown_product"),
        F.count(
            F.when(F.col("order_status").isNotNull() & ~F.col("order_status").isin(*STANDARD_STATUSES), 1)
        ).alias("nonstandard_status"),
        F.count(
            F.when(F.col("traffic_source").isNotNull() & ~F.col("traffic_source").isin(*STANDARD_SOURCES), 1)
        ).alias("nonstandard_source"),
    ]
    row_checks = flagged.agg(*counts)
    distinct = distinct_rows(rows.select("order_id", "ingest_seq"))
    per_order = distinct.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.count(F.lit(1)).alias("_v"))
    order_checks = distinct.agg(F.count(F.lit(1)).alias("distinct_rows")).crossJoin(
        per_order.agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("_v") > 1, 1)).alias("resent_orders"),
        )
    )
    wide = row_checks.crossJoin(order_checks)
    names = (
        ["total_rows", "distinct_rows", "orders", "resent_orders"]
        + [f"null_{c}" for c in NULL_CHECKED]
        + [f"negative_{c}" for c in NEGATIVE_CHECKED]
        + ["unknown_customer", "unknown_product", "nonstandard_status", "nonstandard_source"]
    )
    return wide.select([F.col(n).cast("long").alias(n) for n in names]).unpivot([], names, "check", "row_count")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Landed rows with exact replays removed (one row per order_id and ingest_seq)."""
    return rows.dropDuplicates(["order_id", "ingest_seq"])


def write_quality_summary(summary: DataFrame, path: str) -> DataFrame:
    """Fail when the order table is empty; else write the checks with the run time as headed CSV.

    Returns the (check, row_count) rows that were written.
    """
    kept = materialize(summary)
    total = kept.where(F.col("check") == "total_rows").select("row_count").first()
    if total is None or not total[0]:
        raise EmptyInputError("order_rows is empty")
    stamped = kept.withColumn("run_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).cast("timestamp"))
    return write_and_read_back(stamped, path, single_file=True).select("check", "row_count")


def duplicate_order_report(rows: DataFrame) -> DataFrame:
    """Per order id that arrived more than once: copies, distinct copies, span and conflicts.

    Orders with one row drop out first, because counting distinct values repeats each row for every count.
    """
    business = F.struct(*[c for c in schemas.ORDER_COLUMNS if c != "order_id"])
    copies = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    return (
        rows.where(F.col("order_id").isNotNull())
        .select(*schemas.ORDER_COLUMNS, "ingest_seq")
        .withColumn("_copies", copies)
        .where(F.col("_copies") > 1)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("ingest_seq").alias("distinct_rows"),
            F.min("ingest_seq").alias("first_seq"),
            F.max("ingest_seq").alias("last_seq"),
            (F.count_distinct(business) > 1).alias("conflicting"),
            (F.count_distinct(F.struct(F.col("order_status"))) > 1).alias("status_changed"),
        )
    )


def amount_consistency_check(rows: DataFrame) -> DataFrame:
    """Distinct rows whose stored gross or net amount disagrees with price, quantity and discount."""
    money = T.DecimalType(18, 2)
    checked = distinct_rows(rows).where(
        F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("discount_pct").isNotNull()
    )
    gross = F.col("unit_price") * F.col("quantity")
    expected_gross = F.round(gross, 2).cast(money)
    expected_net = F.round(gross * (F.lit(1) - F.col("discount_pct")), 2).cast(money)
    with_expected = checked.withColumns({"expected_gross": expected_gross, "expected_net": expected_net})
    bad_gross = F.col("gross_sales").isNull() | (F.col("gross_sales") != F.col("expected_gross"))
    bad_net = F.col("net_sales").isNull() | (F.col("net_sales") != F.col("expected_net"))
    problem = F.when(bad_gross & bad_net, "both").when(bad_gross, "gross").when(bad_net, "net")
    return (
        with_expected.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("order_id", "ingest_seq", "gross_sales", "net_sales", "expected_gross", "expected_net", "problem")
    )


def price_mismatch_report(rows: DataFrame, products: DataFrame) -> DataFrame:
    """First arrivals charged a price that none of their product's catalogue rows carries."""
    catalogue = products.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.collect_set("unit_price").alias("_prices"), F.min("unit_price").alias("catalogue_price")
    )
    orders = first_arrival(rows).select("order_id", "product_id", "unit_price")
    joined = orders.join(broadcast_if_small(catalogue), "product_id")
    return joined.where(~F.array_contains("_prices", F.col("unit_price"))).select(
        "order_id",
        "product_id",
        "unit_price",
        "catalogue_price",
        (F.col("unit_price") - F.col("catalogue_price")).cast(T.DecimalType(19, 2)).alias("difference"),
    )


def flag_status_mismatch(rows: DataFrame) -> DataFrame:
    """First arrivals whose completed flag disagrees with their status text."""
    orders = first_arrival(rows)
    flag = F.col("completed_order")
    says_done = F.coalesce(F.col("order_status") == "Completed", F.lit(False))
    odd_flag = ~flag.isin(0, 1)
    disagree = (flag == 1) != says_done
    return orders.where(flag.isNotNull() & (odd_flag | disagree)).select("order_id", "order_status", "completed_order")


def customer_dimension_conflicts(customers: DataFrame) -> DataFrame:
    """Customer keys held by more than one row, and whether the copies disagree."""

    def values(c: str):
        return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))

    return (
        customers.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.struct(*[f.name for f in schemas.CUSTOMERS.fields])).alias("versions"),
            values("country").cast("long").alias("country_values"),
            values("segment_label").cast("long").alias("segment_values"),
        )
        .where(F.col("rows") > 1)
    )


# The same reports in SQL (DuckDB over the raw tables), stating what each returns.

_ALL_COLS = ", ".join(ALL_ROW_COLUMNS)

DATA_QUALITY_SUMMARY_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM order_rows),\n"
    "per_order AS (SELECT order_id, count(*) AS v FROM d WHERE order_id IS NOT NULL GROUP BY order_id)\n"
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        ["SELECT 'total_rows' AS check, count(*) AS row_count FROM order_rows",
         "SELECT 'distinct_rows', count(*) FROM d",
         "SELECT 'orders', count(*) FROM per_order",
         "SELECT 'resent_orders', count(*) FILTER (WHERE v > 1) FROM per_order"]
        + [f"SELECT 'null_{c}', count(*) FILTER (WHERE {c} IS NULL) FROM order_rows" for c in NULL_CHECKED]
        + [f"SELECT 'negative_{c}', count(*) FILTER (WHERE {c} < 0) FROM order_rows" for c in NEGATIVE_CHECKED]
        + [
            "SELECT 'unknown_customer', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)) FROM order_rows",
            "SELECT 'unknown_product', count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM shop_products WHERE product_id IS NOT NULL)) FROM order_rows",
            "SELECT 'nonstandard_status', count(*) FILTER (WHERE order_status IS NOT NULL AND order_status NOT IN ('Completed', 'Cancelled', 'Returned')) FROM order_rows",
            "SELECT 'nonstandard_source', count(*) FILTER (WHERE traffic_source IS NOT NULL AND traffic_source NOT IN ('Organic', 'Paid', 'Email', 'Direct', 'Referral')) FROM order_rows",
        ]
    )
    + "\n)"
)

_BUSINESS = ", ".join(c for c in schemas.ORDER_COLUMNS if c != "order_id")

DUPLICATE_ORDER_REPORT_SQL = f"""
WITH per AS (
    SELECT order_id, count(*) AS rows,
           count(DISTINCT row({', '.join(c for c in ALL_ROW_COLUMNS if c != 'order_id')})) AS distinct_rows,
           min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
           count(DISTINCT row({_BUSINESS})) > 1 AS conflicting,
           count(DISTINCT row(order_status)) > 1 AS status_changed
    FROM order_rows WHERE order_id IS NOT NULL GROUP BY order_id
)
SELECT * FROM per WHERE rows > 1"""

AMOUNT_CONSISTENCY_CHECK_SQL = """
WITH d AS (
    SELECT DISTINCT * FROM order_rows
    WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND discount_pct IS NOT NULL
),
e AS (
    SELECT *, CAST(round(unit_price * quantity, 2) AS DECIMAL(18,2)) AS expected_gross,
           CAST(round(unit_price * quantity * (1 - discount_pct), 2) AS DECIMAL(18,2)) AS expected_net
    FROM d
),
f AS (
    SELECT *, gross_sales IS NULL OR gross_sales <> expected_gross AS bg,
           net_sales IS NULL OR net_sales <> expected_net AS bn FROM e
)
SELECT order_id, ingest_seq, gross_sales, net_sales, expected_gross, expected_net,
       CASE WHEN bg AND bn THEN 'both' WHEN bg THEN 'gross' ELSE 'net' END AS problem
FROM f WHERE bg OR bn"""

PRICE_MISMATCH_REPORT_SQL = """
WITH first_rows AS (
    SELECT * FROM order_rows WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
),
cat AS (
    SELECT product_id, list(unit_price) AS prices, min(unit_price) AS catalogue_price
    FROM shop_products WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT o.order_id, o.product_id, o.unit_price, c.catalogue_price,
       CAST(o.unit_price - c.catalogue_price AS DECIMAL(19,2)) AS difference
FROM first_rows o JOIN cat c USING (product_id)
WHERE NOT list_contains(c.prices, o.unit_price)"""

FLAG_STATUS_MISMATCH_SQL = """
WITH first_rows AS (
    SELECT * FROM order_rows WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
)
SELECT order_id, order_status, completed_order FROM first_rows
WHERE completed_order IS NOT NULL
  AND (completed_order NOT IN (0, 1)
       OR (completed_order = 1) <> coalesce(order_status = 'Completed', false))"""

CUSTOMER_DIMENSION_CONFLICTS_SQL = """
SELECT customer_id, count(*) AS rows,
       count(DISTINCT row(customer_id, customer_name, segment_label, country, signup_date)) AS versions,
       count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS country_values,
       count(DISTINCT segment_label) + max(CASE WHEN segment_label IS NULL THEN 1 ELSE 0 END) AS segment_values
FROM shop_customers GROUP BY customer_id HAVING count(*) > 1"""
