"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

The folder must contain ``order_rows.parquet``, ``shop_customers.parquet``,
``shop_products.parquet`` and, for the feed jobs, ``order_feed_lines.parquet``.
Jobs whose work includes writing (the standard reports, the quality summary,
generated tables, the batch runs and the feed jobs) write to ``out_dir``, or to
a fresh folder under the session's checkpoint root, and return the rows they
wrote. The other jobs return lazy DataFrames: nothing is computed until the
result is written or collected, apart from the small size checks that decide
whether a dimension is broadcast.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.cleaning import clean_sales as _clean_sales
from orderlens.operators.fact import fact_from_rows
from orderlens.plans import (
    approx,
    backfill,
    baskets,
    batch,
    breakdowns,
    customers,
    feeds,
    histories,
    inputs,
    models,
    purchases,
    quality,
    refresh,
    reports,
    revenue,
    segments,
    trends,
    winback,
)
from orderlens.session import fresh_work_dir
from orderlens.sources import synthetic
from orderlens.sources.csv_files import write_and_read_back, write_parquet_table
from orderlens.sources.versioned import VersionedTable
from orderlens.sources.tables import load_shop_tables, read_customers, read_feed_lines, read_order_rows, read_products


def load_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact rows (cleaned orders with customer and product attributes) of a table folder."""
    t = load_shop_tables(spark, base_dir)
    return fact_from_rows(t.orders, t.customers, t.products)


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrivals per order, negatives clamped to zero, with order_month."""
    return _clean_sales(read_order_rows(spark, base_dir))


def _written(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str, single_file: bool = True) -> DataFrame:
    """Write a report as a headed CSV folder named after it and return the written rows."""
    folder = out_dir or fresh_work_dir(spark, "reports")
    return write_and_read_back(df, os.path.join(folder, name), single_file)


def kpi_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three metric rows: total_revenue, conversion_rate (a fraction), average_order_value."""
    return _written(spark, reports.kpi_summary(load_fact(spark, base_dir)), out_dir, "kpi_summary")


def top_products(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten named products with the highest completed revenue, unrounded."""
    return _written(spark, reports.top_products(load_fact(spark, base_dir)), out_dir, "top_products")


def revenue_by_category(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completed revenue per product category (null is its own group), largest first."""
    return _written(spark, reports.revenue_by_category(load_fact(spark, base_dir)), out_dir, "revenue_by_category")


def conversion_by_source(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Percent of all orders flagged completed, per traffic source, highest first."""
    return _written(spark, reports.conversion_by_source(load_fact(spark, base_dir)), out_dir, "conversion_by_source")


def top_customers(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ten customers (null id included) with the highest completed revenue."""
    return _written(spark, reports.top_customers(load_fact(spark, base_dir)), out_dir, "top_customers")


def top_products_by_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten product names with the highest completed revenue, rounded; the unnamed group competes."""
    return reports.top_products_by_revenue(load_fact(spark, base_dir))


def country_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer country: distinct completed orders, revenue and mean order value."""
    return reports.country_performance(load_fact(spark, base_dir))


def monthly_revenue_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue per yyyy-MM month (null date is one group), in month order."""
    return reports.monthly_revenue_trend(load_fact(spark, base_dir))


def customer_segments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """RFM metrics, quartile scores, total score and value segment per customer."""
    segments_df = segments.customer_segments(load_fact(spark, base_dir))
    return _written(spark, segments_df, out_dir, "customer_segments", single_file=False)


def segment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per RFM value segment."""
    return segments.segment_counts(segments.customer_segments(load_fact(spark, base_dir)))


def segment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, revenue, mean spend and revenue share per RFM value segment."""
    return segments.segment_revenue(segments.customer_segments(load_fact(spark, base_dir)))


def segment_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per (country, RFM segment); repeated customer rows count once per copy."""
    t = load_shop_tables(spark, base_dir)
    fact = fact_from_rows(t.orders, t.customers, t.products)
    return segments.segment_by_country(segments.customer_segments(fact), t.customers)


def rfm_quartile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact quantiles at 0, .25, .5, .75, 1 of recency, frequency and monetary."""
    return segments.rfm_quartile_edges(load_fact(spark, base_dir))


def approx_rfm_quartile_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartile edges (rank error far below 1%) from bounded-memory sketches."""
    return segments.approx_rfm_quartile_edges(load_fact(spark, base_dir))


def spend_terciles(spark: SparkSession, base_dir: str) -> DataFrame:
    """High, Medium and Low Value by thirds of completed spend."""
    return segments.spend_terciles(load_fact(spark, base_dir))


def load_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned orders (first arrivals, clamped, with order_month), without dimension joins."""
    return _clean_sales(read_order_rows(spark, base_dir))


# Breakdowns of the fact table.


def revenue_by_country_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue and distinct orders per customer country and month."""
    return breakdowns.revenue_by_country_month(load_fact(spark, base_dir))


def revenue_by_segment_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue, orders and buyers per marketing segment label."""
    return breakdowns.revenue_by_segment_label(load_fact(spark, base_dir))


def conversion_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and percent flagged completed per customer country."""
    return breakdowns.conversion_by_country(load_fact(spark, base_dir))


def conversion_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and percent flagged completed per order month."""
    return breakdowns.conversion_by_month(load_fact(spark, base_dir))


def status_mix_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per status text and month, with each status's share of the month."""
    return breakdowns.status_mix_by_month(load_fact(spark, base_dir))


def return_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, returns, cancellations and their rates per category."""
    return breakdowns.return_rate_by_category(load_fact(spark, base_dir))


def discount_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders, gross, net and discount given per discount level."""
    return breakdowns.discount_mix(load_fact(spark, base_dir))


def average_order_value_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders and exact mean order value per month."""
    return breakdowns.average_order_value_by_month(load_fact(spark, base_dir))


def category_share_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each category's share of its month's completed revenue."""
    return breakdowns.category_share_by_month(load_fact(spark, base_dir))


def profit_by_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue, profit and units per product."""
    return breakdowns.profit_by_product(load_fact(spark, base_dir))


def profit_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue, cost, profit and margin per category."""
    return breakdowns.profit_by_category(load_fact(spark, base_dir))


# Monthly series and forecasts.


def monthly_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Completed revenue per observed month, unrounded, with its zero-based position."""
    return _written(spark, trends.monthly_sales(load_fact(spark, base_dir)), out_dir, "monthly_sales")


def sales_forecast(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The least-squares line extended over the next ``periods`` calendar months."""
    folder = out_dir or fresh_work_dir(spark, "reports")
    series = _written(spark, trends.monthly_sales(load_fact(spark, base_dir)), folder, "monthly_sales")
    return _written(spark, trends.forecast_from_series(series), folder, "sales_forecast")


def forecast_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: least-squares slope and intercept, number of months, last month."""
    return trends.forecast_coefficients(load_fact(spark, base_dir))


def drift_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last value plus h times the mean month-to-month change from first to last month."""
    return trends.drift_forecast(load_fact(spark, base_dir))


def forecast_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit on all but the last ``holdout`` months and compare the line with them."""
    return trends.forecast_backtest(load_fact(spark, base_dir))


def forecast_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month least-squares revenue forecast per product category."""
    return trends.forecast_by_category(load_fact(spark, base_dir))


def forecast_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-month least-squares revenue forecast per customer country."""
    return trends.forecast_by_country(load_fact(spark, base_dir))


def running_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly revenue and its running total; a window over months only."""
    return trends.running_revenue_by_month(load_fact(spark, base_dir))


def month_over_month_growth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every calendar month from the first to the last observed, with change on the month before."""
    return trends.month_over_month_growth(load_fact(spark, base_dir))


def rolling_three_month_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per observed month, revenue over it and the two calendar months before."""
    return trends.rolling_three_month_revenue(load_fact(spark, base_dir))


def daily_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders and revenue per order day (cleaned orders, no joins)."""
    return trends.daily_revenue(load_orders(spark, base_dir))


def weekday_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed orders, revenue and revenue share per day of the week (Monday..Sunday)."""
    return trends.weekday_revenue(load_orders(spark, base_dir))


# Customer lifecycle.


def customer_lifetime_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: order counts by outcome, first and last completed dates, lifetime spend."""
    return customers.customer_lifetime_summary(load_orders(spark, base_dir))


def new_vs_returning_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: first-time and returning buyers and the revenue of each."""
    return customers.new_vs_returning_monthly(load_orders(spark, base_dir))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in each later month."""
    return customers.cohort_retention(load_orders(spark, base_dir))


def repeat_purchase_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of buyers with two or more completed orders, per country and overall."""
    return customers.repeat_purchase_rate(load_orders(spark, base_dir), read_customers(spark, base_dir))


def days_between_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: gaps in days between consecutive completed purchase dates."""
    return customers.days_between_orders(load_orders(spark, base_dir))


def signup_to_first_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each customer's signup to their first order."""
    return customers.signup_to_first_order(load_orders(spark, base_dir), read_customers(spark, base_dir))


def orphan_orders_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders with a missing or unknown customer or product key, by reason."""
    t = load_shop_tables(spark, base_dir)
    return customers.orphan_orders_report(_clean_sales(t.orders), t.customers, t.products)


# Data quality.


def data_quality_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One (check, row_count) row per check; 21 checks."""
    t = load_shop_tables(spark, base_dir)
    summary = quality.data_quality_summary(t.orders, t.customers, t.products)
    folder = out_dir or fresh_work_dir(spark, "quality")
    return quality.write_quality_summary(summary, os.path.join(folder, "data_quality_summary"))


def duplicate_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per order id that arrived more than once: copies, distinct copies, span and conflicts."""
    return quality.duplicate_order_report(read_order_rows(spark, base_dir))


def amount_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows whose stored gross or net amount disagrees with price, quantity and discount."""
    return quality.amount_consistency_check(read_order_rows(spark, base_dir))


def price_mismatch_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrivals charged a price that none of their product's catalogue rows carries."""
    return quality.price_mismatch_report(read_order_rows(spark, base_dir), read_products(spark, base_dir))


def flag_status_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """First arrivals whose completed flag disagrees with their status text."""
    return quality.flag_status_mismatch(read_order_rows(spark, base_dir))


def customer_dimension_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customer keys held by more than one row, and whether the copies disagree."""
    return quality.customer_dimension_conflicts(read_customers(spark, base_dir))


# Publishing, batch runs and CSV drops. Jobs that write take their output folder
# from the session's checkpoint root unless one is given.


def fact_sales(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact table and register it for SQL as ``fact_sales`` (replacing any earlier one)."""
    target = out_dir or fresh_work_dir(spark, "fact-sales")
    return batch.publish_fact(load_fact(spark, base_dir), target)


def sql_report_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Register the fact rows as ``fact_sales``, run the SQL reports and save each as headed CSV."""
    return batch.sql_report_batch(load_fact(spark, base_dir), out_dir or fresh_work_dir(spark, "sql-reports"))


def report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and join once, then write the eight standard reports under ``out_dir``."""
    return batch.report_run(load_shop_tables(spark, base_dir), out_dir or fresh_work_dir(spark, "report-run"))


def report_run_from_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """The standard reports from ``sales.csv``, ``customers.csv`` and ``products.csv`` (files or folders of files).

    Writes the full reports and returns their keys and headline figures.
    """
    target = out_dir or fresh_work_dir(spark, "report-run")
    sales, customer_file, product_file = (os.path.join(csv_dir, f"{n}.csv") for n in ("sales", "customers", "products"))
    batch.report_run(batch.load_shop_csv(spark, sales, customer_file, product_file), target)
    return batch.report_figures(spark, target)


def ingest_sales_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid typed rows of the CSV drops; quarantine and per-file counts are written beside them."""
    parse = feeds.ingest_sales_csv(read_feed_lines(spark, base_dir))
    target = out_dir or fresh_work_dir(spark, "ingest")
    feeds.write_ingest(parse, target)
    return spark.read.parquet(os.path.join(target, "orders"))


def merge_feed_orders(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the drops into the order table kept as versions under ``out_dir`` (next version per merge)."""
    target = out_dir or fresh_work_dir(spark, "merge")
    return feeds.apply_merge(
        read_order_rows(spark, base_dir),
        read_feed_lines(spark, base_dir),
        VersionedTable(os.path.join(target, "orders")),
        os.path.join(target, "quarantine"),
    )


def feed_report_changes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the drops, refresh the eight standard reports, and return the figures that changed."""
    target = out_dir or fresh_work_dir(spark, "refresh")
    return feeds.feed_report_changes(load_shop_tables(spark, base_dir), read_feed_lines(spark, base_dir), target)


def generate_sales_rows(
    spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42, out_dir: str | None = None
) -> DataFrame:
    """A stand-in order table drawn from the folder's dimensions; by default as many rows as order_rows."""
    rows = n if n is not None else read_order_rows(spark, base_dir).count()
    generated = synthetic.generate_sales(spark, read_customers(spark, base_dir), read_products(spark, base_dir), rows, seed)
    target = os.path.join(out_dir or fresh_work_dir(spark, "generated"), "sales")
    write_parquet_table(generated, target)
    return spark.read.parquet(target)


# Approximate and sampled reports.


def approx_distinct_customers_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog, 1% relative deviation)."""
    return approx.approx_distinct_customers_by_month(load_orders(spark, base_dir))


def approx_top_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products holding at least 1% of completed orders, with their counts and shares."""
    return approx.approx_top_products(load_orders(spark, base_dir))


def approx_median_order_value_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of completed order value per category."""
    return approx.approx_median_order_value_by_category(load_fact(spark, base_dir))


def sampled_revenue_estimate(spark: SparkSession, base_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Completed revenue and order count estimated from a hash sample of order ids."""
    return approx.sampled_revenue_estimate(read_order_rows(spark, base_dir), fraction, seed)


def top_products_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-selling products in each category (ties share a rank)."""
    return reports.top_products_per_category(load_fact(spark, base_dir))


def top_customers_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five highest-spending customers in each country (ties share a rank)."""
    return reports.top_customers_per_country(load_fact(spark, base_dir))


def rfm_segment_migration(spark: SparkSession, base_dir: str, days_back: int = 90) -> DataFrame:
    """How customers moved between value segments from a cutoff to now."""
    t = load_shop_tables(spark, base_dir)
    return segments.rfm_segment_migration(fact_from_rows(t.orders, t.customers, t.products), t.orders, days_back)


# Models.


def rfm_kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster customers on standardised RFM; distance is to the cluster's member mean."""
    return models.rfm_kmeans_segments(load_fact(spark, base_dir))


def repeat_purchase_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability that each customer buys again within the horizon, from the full history."""
    return models.repeat_purchase_model(load_orders(spark, base_dir), read_customers(spark, base_dir))


def customer_value_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted completed spend over the next horizon for every customer."""
    return models.customer_value_regression(load_orders(spark, base_dir), read_customers(spark, base_dir))


def product_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten products per customer, not bought before, by implicit-feedback ALS affinity."""
    return models.product_recommendations(load_orders(spark, base_dir))


def feed_quarantine_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined drop lines counted per file and reason, largest first."""
    return feeds.feed_quarantine_reasons(read_feed_lines(spark, base_dir))


def product_pair_copurchase(spark: SparkSession, base_dir: str, min_customers: int = 20) -> DataFrame:
    """Pairs of products bought by at least min_customers of the same customers."""
    return baskets.product_pair_copurchase(load_orders(spark, base_dir), min_customers)


def generate_customer_rows(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """A stand-in customer table with the shares of shop_customers; by default as many rows."""
    customers = read_customers(spark, base_dir)
    return synthetic.customers_like(customers, customers.count() if n is None else n, seed)


def generate_product_rows(spark: SparkSession, base_dir: str, n: int | None = None, seed: int = 42) -> DataFrame:
    """A stand-in catalogue with the categories, prices and margins of shop_products; by default as many rows."""
    products = read_products(spark, base_dir)
    return synthetic.products_like(products, products.count() if n is None else n, seed)


def customer_churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per RFM segment: repeat customers away longer than twice their usual gap between purchases."""
    t = load_shop_tables(spark, base_dir)
    fact = fact_from_rows(t.orders, t.customers, t.products)
    return segments.customer_churn_risk(fact, customers.days_between_orders(_clean_sales(t.orders)))


# Order history, input profiles and win-back.


def order_versions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every order's history as dated versions, written as a table."""
    target = os.path.join(out_dir or fresh_work_dir(spark, "history"), "order_versions")
    write_parquet_table(histories.order_versions(read_order_rows(spark, base_dir)), target)
    return spark.read.parquet(target)


def monthly_revenue_development(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's completed revenue grew as late orders landed."""
    return histories.monthly_revenue_development(read_order_rows(spark, base_dir))


def revenue_change_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month's revenue change by new products, dropped products, units sold and price paid."""
    return histories.revenue_change_drivers(load_orders(spark, base_dir))


def input_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill, distinct values, range and commonest text of every column of the three inputs."""
    t = load_shop_tables(spark, base_dir)
    return inputs.input_profile({"order_rows": t.orders, "shop_customers": t.customers, "shop_products": t.products})


def customer_master(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One trusted row per customer; rows of customers with conflicts are written beside it for review."""
    return inputs.write_customer_master(read_customers(spark, base_dir), out_dir or fresh_work_dir(spark, "customers"))


def acquisition_source_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and repeat buying in the 90 days from the first purchase, per source of that purchase."""
    return winback.acquisition_source_value(load_orders(spark, base_dir))


def customer_reactivation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers at risk in one month who buy again in the next three, per segment."""
    return winback.customer_reactivation(load_fact(spark, base_dir))


# Purchases over time, and revenue from other angles.


def buying_sessions(spark: SparkSession, base_dir: str, gap_days: int = purchases.GAP_DAYS) -> DataFrame:
    """Each customer's purchases a few days apart, joined into shopping trips."""
    return purchases.buying_sessions(load_orders(spark, base_dir), gap_days)


def time_to_second_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """After how many days new customers buy again, and the estimated share still waiting by then."""
    return purchases.time_to_second_order(load_orders(spark, base_dir))


def price_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order beside the price last charged for its product on an earlier day."""
    return purchases.price_in_force(load_orders(spark, base_dir))


def next_purchase_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which products customers buy after which others, over any number of steps."""
    return purchases.next_purchase_patterns(load_orders(spark, base_dir))


def revenue_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed revenue and orders for every combination of country, category and month, with all subtotals."""
    t = load_shop_tables(spark, base_dir)
    return revenue.revenue_cube(fact_from_rows(t.orders, t.customers, t.products), t.customers, t.products)


def revenue_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each day's completed revenue, what was to be expected, and whether the day is unusual."""
    return revenue.revenue_anomalies(load_orders(spark, base_dir))


def revenue_restatement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's reported revenue is off once later returns and corrections are taken in."""
    return revenue.revenue_restatement(read_order_rows(spark, base_dir))


def refreshed_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The figures of the standard reports after two drops: the landed orders, then those of the CSV drop lines.

    Each drop only adds its own sums to the history under ``out_dir``. The reports there are replaced all at once.
    """
    t = load_shop_tables(spark, base_dir)
    history = refresh.OrderHistory(spark, os.path.join(out_dir or fresh_work_dir(spark, "history"), "report_history"))
    history.take_in(_clean_sales(t.orders), t.customers, t.products, "landed")
    history.take_in(feeds.clean_feed_orders(read_feed_lines(spark, base_dir)), t.customers, t.products, "feed")
    return batch.report_figures(spark, history.release_reports())


def report_backfill(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The eight standard reports as they stood at the end of every past month, each written as headed CSV."""
    return backfill.report_backfill(load_shop_tables(spark, base_dir), out_dir or fresh_work_dir(spark, "backfill"))
