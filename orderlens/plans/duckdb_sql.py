"""Building blocks for the SQL statements of what each report returns (DuckDB dialect).

Next to each report, a ``*_SQL`` constant states in plain SQL what the job
returns. The statements read the tables ``order_rows``, ``shop_customers``, ``shop_products`` and
``order_feed_lines`` and are used by the test-suite to check the Spark plans.

DuckDB divides decimals as doubles, so exact half-away-from-zero rounding of a
ratio is written with integer arithmetic (``round_div``).
"""

from __future__ import annotations

# First arrival per order, clamped, with its month.
ORDERS_CTE = """
first_rows AS (
    SELECT * FROM order_rows
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_seq) = 1
),
orders AS (
    SELECT order_id, order_date, customer_id, product_id,
           CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS quantity,
           CASE WHEN unit_price < 0 THEN 0 ELSE unit_price END AS unit_price,
           CASE WHEN discount_pct < 0 THEN 0 ELSE discount_pct END AS discount_pct,
           gross_sales,
           CASE WHEN net_sales < 0 THEN 0 ELSE net_sales END AS net_sales,
           order_status, completed_order, traffic_source,
           strftime(order_date, '%Y-%m') AS order_month
    FROM first_rows
)"""

# Orders joined to both dimensions, with profit.
FACT_CTE = (
    ORDERS_CTE
    + """,
fact AS (
    SELECT o.*, c.country, c.segment_label, p.product_name, p.category, p.unit_cost,
           o.net_sales - p.unit_cost * o.quantity AS profit
    FROM orders o
    LEFT JOIN shop_customers c ON o.customer_id = c.customer_id
    LEFT JOIN shop_products p ON o.product_id = p.product_id
),
done AS (SELECT * FROM fact WHERE order_status = 'Completed')"""
)


def with_orders(body: str) -> str:
    return "WITH " + ORDERS_CTE + "\n" + body


def with_fact(body: str) -> str:
    return "WITH " + FACT_CTE + "\n" + body


def with_fact_ctes(ctes: str, body: str) -> str:
    return "WITH " + FACT_CTE + ",\n" + ctes + "\n" + body


def with_orders_ctes(ctes: str, body: str) -> str:
    return "WITH " + ORDERS_CTE + ",\n" + ctes + "\n" + body


def money(expr: str, digits: int = 2) -> str:
    """Exact decimal rounding, half away from zero, as a double."""
    return f"CAST(round({expr}, {digits}) AS DOUBLE)"


def round_div(num: str, den: str, digits: int, factor: int = 1) -> str:
    """round(num * factor / den, digits) half away from zero, exact, as a double.

    num and den may be integers or decimals with at most two places.
    """
    n = f"(CAST(({num}) * 100 AS HUGEINT) * {factor} * {10 ** digits})"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {10 ** digits} END)"
    )


def mean_round(expr: str, digits: int = 2) -> str:
    """Exact mean of the non-null values, rounded half away from zero."""
    return round_div(f"sum({expr})", f"count({expr})", digits)
