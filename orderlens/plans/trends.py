"""Time-series reports: monthly series, forecasts, running and rolling totals, days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import month_start, month_text, shift_month
from orderlens.functions.numeric import exact_mean, exact_ratio, money, pct
from orderlens.operators.cleaning import is_completed
from orderlens.operators.trend import extend_line, fit_line, monthly_series
from orderlens.plans import duckdb_sql as q

PERIODS = 3


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Completed revenue per observed month, unrounded, with its zero-based position."""
    return monthly_series(fact).select(
        "order_month", F.col("revenue").cast("double").alias("net_sales"), "month_idx"
    ).orderBy("order_month")


def forecast_coefficients(fact: DataFrame) -> DataFrame:
    """One row: least-squares slope and intercept, number of months, last month."""
    fit = fit_line(monthly_series(fact))
    enough = F.col("months") >= 2
    return fit.select(
        F.when(enough, F.col("slope")).alias("slope"),
        F.when(enough, F.col("intercept")).alias("intercept"),
        F.col("months").cast("long").alias("months"),
        "last_month",
    )


def sales_forecast(fact: DataFrame, periods: int = PERIODS) -> DataFrame:
    """The least-squares line extended over the next ``periods`` calendar months."""
    return extend_line(fit_line(monthly_series(fact)), periods).orderBy("order_month")


def forecast_from_series(monthly: DataFrame, periods: int = PERIODS) -> DataFrame:
    """The forecast from an already computed monthly series (order_month, net_sales, month_idx)."""
    series = monthly.select("order_month", F.col("net_sales").alias("revenue"), "month_idx")
    return extend_line(fit_line(series), periods).orderBy("order_month")


def _grouped_forecast(fact: DataFrame, key: str, periods: int) -> DataFrame:
    series = monthly_series(fact, [key])
    return extend_line(fit_line(series, [key]), periods, [key])


def forecast_by_category(fact: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Three-month least-squares revenue forecast per product category."""
    return _grouped_forecast(fact, "category", periods)


def forecast_by_country(fact: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Three-month least-squares revenue forecast per customer country."""
    return _grouped_forecast(fact, "country", periods)


def forecast_backtest(fact: DataFrame, holdout: int = PERIODS) -> DataFrame:
    """Fit on all but the last ``holdout`` months and compare the line with them."""
    series = monthly_series(fact)
    n = series.agg(F.count(F.lit(1)).alias("_n"))
    indexed = series.crossJoin(F.broadcast(n)).where(F.col("_n") >= holdout + 2)
    fit = fit_line(indexed, where=F.col("month_idx") < F.col("_n") - holdout).select("slope", "intercept")
    tested = indexed.where(F.col("month_idx") >= F.col("_n") - holdout).crossJoin(F.broadcast(fit))
    forecast = F.col("slope") * F.col("month_idx") + F.col("intercept")
    actual = F.col("revenue").cast("double")
    error = forecast - actual
    ape = F.when(F.col("revenue") != 0, F.abs(error) / actual * 100)
    return tested.select(
        "order_month",
        money(F.col("revenue")).alias("actual"),
        F.round(forecast, 2).alias("forecast"),
        F.round(error, 2).alias("error"),
        F.round(ape, 2).alias("abs_pct_error"),
    )


def drift_forecast(fact: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Last value plus h times the mean month-to-month change from first to last month."""
    series = monthly_series(fact)
    ends = series.agg(
        F.min_by("revenue", "month_idx").alias("_first"),
        F.max_by("revenue", "month_idx").alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.max("order_month").alias("_month"),
    ).where(F.col("_n") >= 2)
    h = F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("_h")
    ahead = ends.select("*", h)
    steps = F.col("_n") - 1
    numerator = F.col("_last") * steps + F.col("_h") * (F.col("_last") - F.col("_first"))
    return ahead.select(
        shift_month(F.col("_month"), F.col("_h")).alias("order_month"),
        exact_ratio(numerator, steps, 2).alias("forecast_net_sales"),
    )


def running_revenue_by_month(fact: DataFrame) -> DataFrame:
    """Monthly revenue and its running total; a window over months only."""
    series = monthly_series(fact)
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return series.select(
        "order_month",
        money(F.col("revenue")).alias("revenue"),
        money(F.sum("revenue").over(upto)).alias("cumulative_revenue"),
    )


def _month_number(month) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def month_over_month_growth(fact: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last observed, with change on the month before."""
    series = monthly_series(fact).select("order_month", "revenue")
    span = series.agg(F.min("order_month").alias("_a"), F.max("order_month").alias("_b"))
    months = span.select(
        F.explode(F.sequence(month_start("_a"), month_start("_b"), F.expr("INTERVAL 1 MONTH"))).alias("_d")
    ).select(month_text("_d").alias("order_month"))
    full = months.join(series, "order_month", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0).cast("decimal(28,2)"))
    )
    prev = F.lag("revenue").over(Window.orderBy("order_month"))
    with_prev = full.withColumn("_prev", prev)
    return with_prev.select(
        "order_month",
        money(F.col("revenue")).alias("revenue"),
        money(F.col("_prev")).alias("previous_revenue"),
        pct(F.col("revenue") - F.col("_prev"), F.col("_prev")).alias("growth_pct"),
    )


def rolling_three_month_revenue(fact: DataFrame) -> DataFrame:
    """Per observed month, revenue over it and the two calendar months before."""
    series = monthly_series(fact).withColumn("_m", _month_number(F.col("order_month")))
    w = Window.orderBy("_m").rangeBetween(-2, 0)
    return series.select(
        "order_month",
        money(F.col("revenue")).alias("revenue"),
        money(F.sum("revenue").over(w)).alias("rolling_3m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"),
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Completed orders and revenue per order day (cleaned orders, no joins)."""
    return (
        orders.where(is_completed() & F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            money(F.sum("net_sales")).alias("revenue"),
            exact_mean(F.col("net_sales")).alias("avg_order_value"),
        )
    )


def weekday_revenue(orders: DataFrame) -> DataFrame:
    """Completed orders, revenue and revenue share per day of the week (Monday..Sunday)."""
    per = (
        orders.where(is_completed() & F.col("order_date").isNotNull())
        .groupBy(F.date_format("order_date", "EEEE").alias("weekday"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_sales").alias("_rev"))
    )
    total = per.agg(F.sum("_rev").alias("_total"))
    return per.crossJoin(F.broadcast(total)).select(
        "weekday", "orders", money(F.col("_rev")).alias("revenue"), pct(F.col("_rev"), F.col("_total")).alias("share_pct")
    )


# The same reports in SQL (DuckDB over the raw tables), stating what each returns.

_SERIES = """
series AS (
    SELECT order_month, coalesce(sum(net_sales), 0) AS revenue,
           CAST(row_number() OVER (ORDER BY order_month) - 1 AS INT) AS month_idx
    FROM done WHERE order_date IS NOT NULL GROUP BY order_month
),
fit AS (
    SELECT regr_slope(CAST(revenue AS DOUBLE), month_idx) AS slope,
           regr_intercept(CAST(revenue AS DOUBLE), month_idx) AS intercept,
           count(*) AS months, max(order_month) AS last_month
    FROM series
)"""

MONTHLY_SALES_SQL = q.with_fact_ctes(
    _SERIES, "SELECT order_month, CAST(revenue AS DOUBLE) AS net_sales, month_idx FROM series"
)

FORECAST_COEFFICIENTS_SQL = q.with_fact_ctes(
    _SERIES,
    """SELECT CASE WHEN months >= 2 THEN slope END AS slope,
       CASE WHEN months >= 2 THEN intercept END AS intercept,
       months, last_month FROM fit""",
)

SALES_FORECAST_SQL = q.with_fact_ctes(
    _SERIES,
    """SELECT strftime(CAST(last_month || '-01' AS DATE) + to_months(h), '%Y-%m') AS order_month,
       round(slope * (months - 1 + h) + intercept, 2) AS forecast_net_sales
FROM fit, range(1, 4) r(h) WHERE months >= 2""",
)

DRIFT_FORECAST_SQL = q.with_fact_ctes(
    _SERIES
    + """,
ends AS (
    SELECT arg_min(revenue, month_idx) AS f, arg_max(revenue, month_idx) AS v,
           count(*) AS n, max(order_month) AS last_month FROM series
)""",
    f"""SELECT strftime(CAST(last_month || '-01' AS DATE) + to_months(h), '%Y-%m') AS order_month,
       {q.round_div('v * (n - 1) + h * (v - f)', 'n - 1', 2)} AS forecast_net_sales
FROM ends, range(1, 4) r(h) WHERE n >= 2""",
)

FORECAST_BACKTEST_SQL = q.with_fact_ctes(
    _SERIES
    + """,
sized AS (SELECT *, count(*) OVER () AS n FROM series),
train AS (
    SELECT regr_slope(CAST(revenue AS DOUBLE), month_idx) AS slope,
           regr_intercept(CAST(revenue AS DOUBLE), month_idx) AS intercept
    FROM sized WHERE n >= 5 AND month_idx < n - 3
)""",
    """SELECT order_month, CAST(round(revenue, 2) AS DOUBLE) AS actual,
       round(slope * month_idx + intercept, 2) AS forecast,
       round(slope * month_idx + intercept - CAST(revenue AS DOUBLE), 2) AS error,
       CASE WHEN revenue <> 0 THEN round(abs(slope * month_idx + intercept - CAST(revenue AS DOUBLE)) / CAST(revenue AS DOUBLE) * 100, 2) END AS abs_pct_error
FROM sized, train WHERE n >= 5 AND month_idx >= n - 3""",
)


def _grouped_forecast_sql(key: str) -> str:
    return q.with_fact_ctes(
        f"""gseries AS (
    SELECT {key}, order_month, coalesce(sum(net_sales), 0) AS revenue,
           row_number() OVER (PARTITION BY {key} ORDER BY order_month) - 1 AS month_idx
    FROM done WHERE order_date IS NOT NULL GROUP BY {key}, order_month
),
gfit AS (
    SELECT {key}, regr_slope(CAST(revenue AS DOUBLE), month_idx) AS slope,
           regr_intercept(CAST(revenue AS DOUBLE), month_idx) AS intercept,
           count(*) AS months, max(order_month) AS last_month
    FROM gseries GROUP BY {key}
)""",
        f"""SELECT {key}, strftime(CAST(last_month || '-01' AS DATE) + to_months(h), '%Y-%m') AS order_month,
       round(slope * (months - 1 + h) + intercept, 2) AS forecast_net_sales
FROM gfit, range(1, 4) r(h) WHERE months >= 2""",
    )


FORECAST_BY_CATEGORY_SQL = _grouped_forecast_sql("category")
FORECAST_BY_COUNTRY_SQL = _grouped_forecast_sql("country")

RUNNING_REVENUE_BY_MONTH_SQL = q.with_fact_ctes(
    _SERIES,
    f"""SELECT order_month, {q.money('revenue')} AS revenue,
       {q.money('sum(revenue) OVER (ORDER BY order_month)')} AS cumulative_revenue
FROM series""",
)

MONTH_OVER_MONTH_GROWTH_SQL = q.with_fact_ctes(
    _SERIES
    + """,
months AS (
    SELECT strftime(d, '%Y-%m') AS order_month FROM (
        SELECT unnest(generate_series(CAST(min(order_month) || '-01' AS DATE),
                                      CAST(max(order_month) || '-01' AS DATE), INTERVAL 1 MONTH)) AS d
        FROM series) WHERE d IS NOT NULL
),
full_series AS (
    SELECT m.order_month, coalesce(s.revenue, 0) AS revenue FROM months m LEFT JOIN series s USING (order_month)
),
with_prev AS (SELECT *, lag(revenue) OVER (ORDER BY order_month) AS prev FROM full_series)""",
    f"""SELECT order_month, {q.money('revenue')} AS revenue, {q.money('prev')} AS previous_revenue,
       {q.round_div('revenue - prev', 'prev', 2, 100)} AS growth_pct
FROM with_prev""",
)

ROLLING_THREE_MONTH_REVENUE_SQL = q.with_fact_ctes(
    _SERIES
    + """,
numbered AS (
    SELECT *, CAST(substr(order_month, 1, 4) AS INT) * 12 + CAST(substr(order_month, 6, 2) AS INT) AS m FROM series
)""",
    f"""SELECT a.order_month, {q.money('any_value(a.revenue)')} AS revenue,
       {q.money('sum(b.revenue)')} AS rolling_3m, CAST(count(*) AS INT) AS months_present
FROM numbered a JOIN numbered b ON b.m BETWEEN a.m - 2 AND a.m
GROUP BY a.order_month""",
)

DAILY_REVENUE_SQL = q.with_orders(
    f"""SELECT order_date, count(*) AS orders, {q.money('sum(net_sales)')} AS revenue,
       {q.mean_round('net_sales')} AS avg_order_value
FROM orders WHERE order_status = 'Completed' AND order_date IS NOT NULL GROUP BY order_date"""
)

WEEKDAY_REVENUE_SQL = q.with_orders(
    f"""SELECT dayname(order_date) AS weekday, count(*) AS orders, {q.money('sum(net_sales)')} AS revenue,
       {q.round_div('sum(net_sales)', "(SELECT sum(net_sales) FROM orders WHERE order_status = 'Completed' AND order_date IS NOT NULL)", 2, 100)} AS share_pct
FROM orders WHERE order_status = 'Completed' AND order_date IS NOT NULL GROUP BY dayname(order_date)"""
)
