"""Each job against its DuckDB statement over the same raw tables."""

from __future__ import annotations

import pytest

from ordermart import jobs
from ordermart.operators import cleaning_sql as C
from ordermart.operators import reports_sql as R
from ordermart.operators import star_sql as S
from ordermart.operators.anonymous_sql import ANONYMOUS_CUSTOMER_REPORT_SQL
from ordermart.operators.order_steps_sql import ORDER_LIFECYCLE_SQL, PRODUCT_PROFIT_SQL
from ordermart.operators.people_sql import LINK_CUSTOMERS_SQL
from ordermart.operators.restatement_sql import MONTH_CLOSE_RESTATEMENT_SQL
from ordermart.operators.settlements_sql import RECONCILE_PAYMENTS_SQL, REVENUE_AFTER_REFUNDS_SQL
from ordermart.plans.erasure_sql import ERASE_CUSTOMERS_SQL
from ordermart.plans.repair_sql import REPAIR_SOURCES_SQL
from tests.sqlcheck import assert_same_rows, duck_connection

CASES = [
    ("quality_chain", jobs.run_quality_chain, C.QUALITY_CHAIN_SQL, False),
    ("clean_sources", jobs.run_clean_sources, C.CLEAN_SOURCES_SQL, False),
    ("quality_audit", jobs.run_quality_audit, C.QUALITY_AUDIT_SQL, False),
    ("reject_report", jobs.run_reject_report, C.REJECT_REPORT_SQL, False),
    ("dedup_by_key", jobs.run_dedup_by_key, C.DEDUP_BY_KEY_SQL, False),
    ("dedup_rows", jobs.run_dedup_rows, C.DEDUP_ROWS_SQL, False),
    ("drop_null_columns", jobs.run_drop_null_columns, C.DROP_NULL_COLUMNS_SQL, False),
    ("drop_null_any", jobs.run_drop_null_any, C.DROP_NULL_ANY_SQL, False),
    ("filter_range", jobs.run_filter_range, C.FILTER_RANGE_SQL, False),
    ("filter_non_negative", jobs.run_filter_non_negative, C.FILTER_NON_NEGATIVE_SQL, False),
    ("surrogate_keys", jobs.run_surrogate_keys, S.SURROGATE_KEYS_SQL, False),
    ("customer_tenure", jobs.run_customer_tenure, S.CUSTOMER_TENURE_SQL, False),
    ("dim_customer", jobs.run_dim_customer, S.DIM_CUSTOMER_SQL, False),
    ("dim_product", jobs.run_dim_product, S.DIM_PRODUCT_SQL, False),
    ("dim_date", jobs.run_dim_date, S.DIM_DATE_SQL, False),
    ("dim_shipping", jobs.run_dim_shipping, S.DIM_SHIPPING_SQL, False),
    ("dim_payment", jobs.run_dim_payment, S.DIM_PAYMENT_SQL, False),
    ("line_amounts", jobs.run_line_amounts, S.LINE_AMOUNTS_SQL, False),
    ("fact_orders", jobs.run_fact_orders, S.FACT_ORDERS_SQL, False),
    ("fact_orders_first_match", jobs.run_fact_orders_first_match, S.FACT_ORDERS_FIRST_MATCH_SQL, False),
    ("multi_payment_orders", jobs.run_multi_payment_orders, S.MULTI_PAYMENT_ORDERS_SQL, False),
    ("star_schema", jobs.run_star_schema, S.STAR_SCHEMA_SQL, False),
    ("mask_email", jobs.run_mask_email, S.MASK_EMAIL_SQL, False),
    ("mask_phone", jobs.run_mask_phone, S.MASK_PHONE_SQL, False),
    ("mask_redact", jobs.run_mask_redact, S.MASK_REDACT_SQL, False),
    ("mask_card", jobs.run_mask_card, S.MASK_CARD_SQL, False),
    ("mask_tables", jobs.run_mask_tables, S.MASK_TABLES_SQL, False),
    ("kpi_total_revenue", jobs.run_kpi_total_revenue, S.KPI_TOTAL_REVENUE_SQL, False),
    ("kpi_revenue_by_month", jobs.run_kpi_revenue_by_month, S.KPI_REVENUE_BY_MONTH_SQL, True),
    (
        "kpi_revenue_by_month_first_match",
        jobs.run_kpi_revenue_by_month_first_match,
        S.KPI_REVENUE_BY_MONTH_FIRST_MATCH_SQL,
        True,
    ),
    ("kpi_revenue_growth", jobs.run_kpi_revenue_growth, S.KPI_REVENUE_GROWTH_SQL, True),
    ("kpi_revenue_by_category", jobs.run_kpi_revenue_by_category, S.KPI_REVENUE_BY_CATEGORY_SQL, True),
    ("kpi_revenue_by_segment", jobs.run_kpi_revenue_by_segment, S.KPI_REVENUE_BY_SEGMENT_SQL, True),
    ("kpi_aov", jobs.run_kpi_aov, S.KPI_AOV_SQL, False),
    ("kpi_customer_lifetime_value", jobs.run_kpi_customer_lifetime_value, S.KPI_CUSTOMER_LIFETIME_VALUE_SQL, False),
    ("kpi_customer_acquisition", jobs.run_kpi_customer_acquisition, S.KPI_CUSTOMER_ACQUISITION_SQL, True),
    ("kpi_churn_rate", jobs.run_kpi_churn_rate, S.KPI_CHURN_RATE_SQL, False),
    ("kpi_repeat_purchase_rate", jobs.run_kpi_repeat_purchase_rate, S.KPI_REPEAT_PURCHASE_RATE_SQL, False),
    ("kpi_avg_orders_per_customer", jobs.run_kpi_avg_orders_per_customer, S.KPI_AVG_ORDERS_PER_CUSTOMER_SQL, False),
    ("kpi_top_products_by_revenue", jobs.run_kpi_top_products_by_revenue, S.KPI_TOP_PRODUCTS_BY_REVENUE_SQL, True),
    ("kpi_top_products_by_quantity", jobs.run_kpi_top_products_by_quantity, S.KPI_TOP_PRODUCTS_BY_QUANTITY_SQL, True),
    ("kpi_product_profit_margin", jobs.run_kpi_product_profit_margin, S.KPI_PRODUCT_PROFIT_MARGIN_SQL, False),
    ("kpi_category_contribution", jobs.run_kpi_category_contribution, S.KPI_CATEGORY_CONTRIBUTION_SQL, True),
    ("kpi_avg_discount_by_category", jobs.run_kpi_avg_discount_by_category, S.KPI_AVG_DISCOUNT_BY_CATEGORY_SQL, True),
    ("duplicate_report", jobs.run_duplicate_report, R.DUPLICATE_REPORT_SQL, False),
    ("orphan_report", jobs.run_orphan_report, R.ORPHAN_REPORT_SQL, False),
    ("landing_lag_histogram", jobs.run_landing_lag_histogram, R.LANDING_LAG_HISTOGRAM_SQL, False),
    ("delivery_performance", jobs.run_delivery_performance, R.DELIVERY_PERFORMANCE_SQL, False),
    ("payment_status_summary", jobs.run_payment_status_summary, R.PAYMENT_STATUS_SUMMARY_SQL, False),
    ("refund_report", jobs.run_refund_report, R.REFUND_REPORT_SQL, False),
    ("monthly_active_buyers", jobs.run_monthly_active_buyers, R.MONTHLY_ACTIVE_BUYERS_SQL, False),
    ("cohort_retention", jobs.run_cohort_retention, R.COHORT_RETENTION_SQL, False),
    ("rfm_scores", jobs.run_rfm_scores, R.RFM_SCORES_SQL, False),
    ("product_affinity", jobs.run_product_affinity, R.PRODUCT_AFFINITY_SQL, True),
    ("pii_leak_check", jobs.run_pii_leak_check, R.PII_LEAK_CHECK_SQL, False),
    ("reconcile_payments", jobs.run_reconcile_payments, RECONCILE_PAYMENTS_SQL, False),
    ("revenue_after_refunds", jobs.run_revenue_after_refunds, REVENUE_AFTER_REFUNDS_SQL, False),
    ("month_close_restatement", jobs.run_month_close_restatement, MONTH_CLOSE_RESTATEMENT_SQL, False),
    ("erase_customers", jobs.run_erase_customers, ERASE_CUSTOMERS_SQL, False),
    ("repair_sources", jobs.run_repair_sources, REPAIR_SOURCES_SQL, False),
    ("order_lifecycle", jobs.run_order_lifecycle, ORDER_LIFECYCLE_SQL, False),
    ("product_profit", jobs.run_product_profit, PRODUCT_PROFIT_SQL, False),
    ("link_customers", jobs.run_link_customers, LINK_CUSTOMERS_SQL, False),
    ("anonymous_customer_report", jobs.run_anonymous_customer_report, ANONYMOUS_CUSTOMER_REPORT_SQL, False),
]


@pytest.fixture(scope="module")
def duck(small_dir):
    return duck_connection(small_dir)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, small_dir, duck, name, job, sql, ordered):
    assert_same_rows(job(spark, small_dir), duck, sql, ordered=ordered)


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), odd_duck, sql, ordered=ordered)
