"""Breakdowns, trends, lifecycle and data-quality reports agree with their SQL statements."""

from __future__ import annotations

import pytest

from support import assert_same_rows, duck_for, table_dir
from orderlens import jobs
from orderlens.plans import breakdowns, customers, quality, trends

CASES = [
    (jobs.revenue_by_country_month, breakdowns.REVENUE_BY_COUNTRY_MONTH_SQL),
    (jobs.revenue_by_segment_label, breakdowns.REVENUE_BY_SEGMENT_LABEL_SQL),
    (jobs.conversion_by_country, breakdowns.CONVERSION_BY_COUNTRY_SQL),
    (jobs.conversion_by_month, breakdowns.CONVERSION_BY_MONTH_SQL),
    (jobs.status_mix_by_month, breakdowns.STATUS_MIX_BY_MONTH_SQL),
    (jobs.return_rate_by_category, breakdowns.RETURN_RATE_BY_CATEGORY_SQL),
    (jobs.discount_mix, breakdowns.DISCOUNT_MIX_SQL),
    (jobs.average_order_value_by_month, breakdowns.AVERAGE_ORDER_VALUE_BY_MONTH_SQL),
    (jobs.category_share_by_month, breakdowns.CATEGORY_SHARE_BY_MONTH_SQL),
    (jobs.profit_by_product, breakdowns.PROFIT_BY_PRODUCT_SQL),
    (jobs.profit_by_category, breakdowns.PROFIT_BY_CATEGORY_SQL),
    (jobs.monthly_sales, trends.MONTHLY_SALES_SQL),
    (jobs.sales_forecast, trends.SALES_FORECAST_SQL),
    (jobs.forecast_coefficients, trends.FORECAST_COEFFICIENTS_SQL),
    (jobs.drift_forecast, trends.DRIFT_FORECAST_SQL),
    (jobs.forecast_backtest, trends.FORECAST_BACKTEST_SQL),
    (jobs.forecast_by_category, trends.FORECAST_BY_CATEGORY_SQL),
    (jobs.forecast_by_country, trends.FORECAST_BY_COUNTRY_SQL),
    (jobs.running_revenue_by_month, trends.RUNNING_REVENUE_BY_MONTH_SQL),
    (jobs.month_over_month_growth, trends.MONTH_OVER_MONTH_GROWTH_SQL),
    (jobs.rolling_three_month_revenue, trends.ROLLING_THREE_MONTH_REVENUE_SQL),
    (jobs.daily_revenue, trends.DAILY_REVENUE_SQL),
    (jobs.weekday_revenue, trends.WEEKDAY_REVENUE_SQL),
    (jobs.customer_lifetime_summary, customers.CUSTOMER_LIFETIME_SUMMARY_SQL),
    (jobs.new_vs_returning_monthly, customers.NEW_VS_RETURNING_MONTHLY_SQL),
    (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    (jobs.repeat_purchase_rate, customers.REPEAT_PURCHASE_RATE_SQL),
    (jobs.days_between_orders, customers.DAYS_BETWEEN_ORDERS_SQL),
    (jobs.signup_to_first_order, customers.SIGNUP_TO_FIRST_ORDER_SQL),
    (jobs.orphan_orders_report, customers.ORPHAN_ORDERS_REPORT_SQL),
    (jobs.data_quality_summary, quality.DATA_QUALITY_SUMMARY_SQL),
    (jobs.duplicate_order_report, quality.DUPLICATE_ORDER_REPORT_SQL),
    (jobs.amount_consistency_check, quality.AMOUNT_CONSISTENCY_CHECK_SQL),
    (jobs.price_mismatch_report, quality.PRICE_MISMATCH_REPORT_SQL),
    (jobs.flag_status_mismatch, quality.FLAG_STATUS_MISMATCH_SQL),
    (jobs.customer_dimension_conflicts, quality.CUSTOMER_DIMENSION_CONFLICTS_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    base = table_dir(folder)
    assert_same_rows(job(spark, base), duck_for(base), sql)
