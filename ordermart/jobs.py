"""One function per job, each reading the raw tables from a folder.

Every function takes ``(spark, folder)``, where ``folder`` holds the raw tables
as ``<table>.parquet`` (order_lines, shoppers, products, payments, shipments,
shopper_updates), and returns a DataFrame. They compose the operators with the
default job description (rule chains, masking policy, as_of 2025-01-01).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import anonymous, cleaning, dimensions, fact, forecast, kpis, masking, models, order_steps, people, recommend
from ordermart.operators import reports, restatement, settlements
from ordermart.operators.numbering import surrogate_keys
from ordermart.plans.cleaning import clean_sources, clean_sources_report, quality_audit
from ordermart.plans.defaults import DEFAULT_AS_OF, DEFAULT_MASKING, DEFAULT_RULES, DEFAULT_SOURCE_FORMATS
from ordermart.plans.erasure import erase_customers
from ordermart.plans.repair import repair_sources
from ordermart.plans.star import build_sales, build_star, table_sizes
from ordermart.plans import warehouse_job as wj
from ordermart.schemas import ORDER_LINES, PAYMENTS, SHOPPERS
from ordermart.session import scratch_dir
from ordermart.sources import files
from ordermart.sources.tables import customer_changes, raw_source, raw_sources, read_table
from ordermart.streaming import customers
from ordermart.streaming.sales_history import SalesHistory

ROW_IDS = {"dim_customer": "customer_id", "dim_payment": "payment_id"}


# ------------------------------------------------------------------ shared


def _orders_rules():
    return cleaning.rules_from_config(DEFAULT_RULES["orders"])


def clean_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five sources cleaned by their default chains."""
    return clean_sources(raw_sources(spark, folder), DEFAULT_RULES)


def star_tables(spark: SparkSession, folder: str, first_match: bool = False) -> dict[str, DataFrame]:
    """The six warehouse tables, unmasked."""
    return build_star(clean_tables(spark, folder), DEFAULT_AS_OF, first_match=first_match)


def warehouse_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six warehouse tables after the default masking policy."""
    masked, _ = masking.mask_tables(star_tables(spark, folder), DEFAULT_MASKING)
    return masked


def sales_tables(spark: SparkSession, folder: str, first_match: bool = False) -> dict[str, DataFrame]:
    """What reports on sales need of the warehouse: no payment or shipment is numbered."""
    return build_sales(clean_tables(spark, folder), DEFAULT_AS_OF, first_match)


def dimension_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """The named dimensions alone, unmasked."""
    return build_star(clean_tables(spark, folder), DEFAULT_AS_OF, only=names)


def masked_dimensions(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    """The named dimensions alone, after their part of the default masking policy."""
    policy = [rule for rule in DEFAULT_MASKING if rule["table"] in names]
    return masking.mask_tables(dimension_tables(spark, folder, *names), policy)[0]


# ---------------------------------------------------------------- cleaning


def run_quality_chain(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.apply_rules(raw_source(spark, folder, "orders"), _orders_rules())


def run_clean_sources(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_sources(spark, folder)
    return clean_sources_report(raw, clean_sources(raw, DEFAULT_RULES))


def run_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality_audit(raw_sources(spark, folder), DEFAULT_RULES)


def run_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected order lines, written to a quarantine table and read from there."""
    rejected = cleaning.rejected_rows(raw_source(spark, folder, "orders"), _orders_rules())
    path = f"{scratch_dir(spark, 'quarantine')}/order_lines"
    files.write_table(rejected, path, "parquet")
    return spark.read.schema(rejected.schema).parquet(path)


def run_dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_by_key(raw_source(spark, folder, "orders"), ["order_id", "product_id"])


def run_dedup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_rows(raw_source(spark, folder, "orders"))


def run_drop_null_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_nulls(raw_source(spark, folder, "orders"), ["order_id", "customer_id", "product_id"])


def run_drop_null_any(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_nulls(raw_source(spark, folder, "shipping"))


def run_filter_range(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.keep_in_range(raw_source(spark, folder, "orders"), "discount_pct", 0.0, 1.0)


def run_filter_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.keep_non_negative(raw_source(spark, folder, "orders"), ["quantity", "unit_price"])


# ------------------------------------------------------------------- star


def run_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    customers = clean_tables(spark, folder)["customers"]
    return surrogate_keys(customers.select("customer_id"), "customer_id", "customer_key")


def run_customer_tenure(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.customer_tenure(clean_tables(spark, folder)["customers"], DEFAULT_AS_OF)


def run_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_customer(clean_tables(spark, folder)["customers"], DEFAULT_AS_OF)


def run_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_product(clean_tables(spark, folder)["products"])


def run_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_date(clean_tables(spark, folder)["orders"])


def run_dim_shipping(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_shipping(clean_tables(spark, folder)["shipping"])


def run_dim_payment(spark: SparkSession, folder: str) -> DataFrame:
    return dimensions.dim_payment(clean_tables(spark, folder)["payments"])


def run_line_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return fact.line_amounts(clean_tables(spark, folder)["orders"])


def run_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    return star_tables(spark, folder)["fact_orders"]


def run_fact_orders_first_match(spark: SparkSession, folder: str) -> DataFrame:
    return star_tables(spark, folder, first_match=True)["fact_orders"]


def run_multi_payment_orders(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return fact.multi_payment_orders(clean["orders"], clean["payments"], clean["shipping"])


def run_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    return table_sizes(star_tables(spark, folder))


# ---------------------------------------------------------------- masking


def _masked_column(spark: SparkSession, folder: str, table: str, column: str) -> DataFrame:
    return masked_dimensions(spark, folder, table)[table].select(ROW_IDS[table], column)


def run_mask_email(spark: SparkSession, folder: str) -> DataFrame:
    return _masked_column(spark, folder, "dim_customer", "email")


def run_mask_phone(spark: SparkSession, folder: str) -> DataFrame:
    return _masked_column(spark, folder, "dim_customer", "phone")


def run_mask_redact(spark: SparkSession, folder: str) -> DataFrame:
    return _masked_column(spark, folder, "dim_customer", "address")


def run_mask_card(spark: SparkSession, folder: str) -> DataFrame:
    return _masked_column(spark, folder, "dim_payment", "card_number")


def run_mask_tables(spark: SparkSession, folder: str) -> DataFrame:
    return masking.masked_cells(masked_dimensions(spark, folder, *ROW_IDS), DEFAULT_MASKING, ROW_IDS)


# ------------------------------------------------------------------- KPIs


def kpi_tables(spark: SparkSession, folder: str, shared_fact: bool = False) -> dict[str, DataFrame]:
    """All sixteen KPIs over the masked warehouse, without its payments and shipments.

    With ``shared_fact`` the fact is built once and written as Parquet to a new
    scratch folder under the shared folder, so KPIs computed together read it
    instead of each rebuilding it from the raw order lines, and each reads
    only the fact columns it uses.
    """
    policy = [rule for rule in DEFAULT_MASKING if rule["table"] == "dim_customer"]
    tables, _ = masking.mask_tables(sales_tables(spark, folder), policy)
    if shared_fact:
        staged = f"{scratch_dir(spark, 'kpi-fact')}/fact_orders"
        tables["fact_orders"].write.parquet(staged)
        tables = {**tables, "fact_orders": spark.read.parquet(staged)}
    return kpis.kpi_suite(tables, together=shared_fact)


def _kpi(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return kpi_tables(spark, folder)[name]

    job.__name__ = f"run_{name}"
    job.__doc__ = f"The {name} table over the masked warehouse built from the raw tables in ``folder``."
    return job


run_kpi_total_revenue = _kpi("kpi_total_revenue")
run_kpi_revenue_by_month = _kpi("kpi_revenue_by_month")
run_kpi_revenue_growth = _kpi("kpi_revenue_growth")
run_kpi_revenue_by_category = _kpi("kpi_revenue_by_category")
run_kpi_revenue_by_segment = _kpi("kpi_revenue_by_segment")
run_kpi_aov = _kpi("kpi_aov")
run_kpi_customer_lifetime_value = _kpi("kpi_customer_lifetime_value")
run_kpi_churn_rate = _kpi("kpi_churn_rate")
run_kpi_repeat_purchase_rate = _kpi("kpi_repeat_purchase_rate")
run_kpi_avg_orders_per_customer = _kpi("kpi_avg_orders_per_customer")
run_kpi_top_products_by_revenue = _kpi("kpi_top_products_by_revenue")
run_kpi_top_products_by_quantity = _kpi("kpi_top_products_by_quantity")
run_kpi_category_contribution = _kpi("kpi_category_contribution")
run_kpi_avg_discount_by_category = _kpi("kpi_avg_discount_by_category")


def run_kpi_customer_acquisition(spark: SparkSession, folder: str) -> DataFrame:
    """Sign-ups by month, from the customer dimension alone."""
    return kpis.kpi_customer_acquisition(masked_dimensions(spark, folder, "dim_customer")["dim_customer"])


def run_kpi_product_profit_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue margins, from the product dimension alone."""
    return kpis.kpi_product_profit_margin(masked_dimensions(spark, folder, "dim_product")["dim_product"])


def run_kpi_revenue_by_month_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue over the first-match fact: an order with several
    payments or shipments counts each of its lines once, so revenue is not
    multiplied by the fan-out of the one-row-per-pair fact."""
    tables = sales_tables(spark, folder, first_match=True)
    return kpis.kpi_revenue_by_month(tables["fact_orders"], tables["dim_date"])


def run_kpi_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All KPI tables produced and written, then counted."""
    out = f"{scratch_dir(spark, 'kpi-suite')}/kpis"
    return table_sizes(wj.write_kpis(kpi_tables(spark, folder, shared_fact=True), out), name_col="kpi_name")


# ---------------------------------------------------------------- reports


def run_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_report(raw_sources(spark, folder))


def run_orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.orphan_report(clean_tables(spark, folder))


def run_landing_lag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.landing_lag_histogram(raw_source(spark, folder, "orders"))


def run_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return reports.delivery_performance(dimensions.shipping_days(clean_tables(spark, folder)["shipping"]))


def run_payment_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_status_summary(clean_tables(spark, folder)["payments"])


def _buyer_days(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Who ordered on which day, and the calendar."""
    clean = clean_tables(spark, folder)
    dims = build_star(clean, DEFAULT_AS_OF, only=("dim_customer", "dim_date"))
    return fact.buyer_days(clean["orders"], dims["dim_customer"], dims["dim_date"]), dims["dim_date"]


def run_monthly_active_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_active_buyers(*_buyer_days(spark, folder))


def run_approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_monthly_buyers(*_buyer_days(spark, folder))


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cohort_retention(*_buyer_days(spark, folder))


def run_refund_report(spark: SparkSession, folder: str) -> DataFrame:
    """Returned shipments and failed payments by month of order, and the revenue they touch."""
    clean = clean_tables(spark, folder)
    return reports.refund_report(clean["orders"], clean["payments"], clean["shipping"])


def run_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    star = sales_tables(spark, folder)
    return reports.rfm_scores(star["fact_orders"], star["dim_date"])


def run_product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.product_affinity(clean_tables(spark, folder)["orders"])


def run_approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_hitter_products(sales_tables(spark, folder)["fact_orders"])


def run_approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_value_quantiles(sales_tables(spark, folder)["fact_orders"])


def run_pii_leak_check(spark: SparkSession, folder: str) -> DataFrame:
    personal = reports.personal_values(read_table(spark, folder, "shoppers"), read_table(spark, folder, "payments"))
    return reports.pii_leak_check(warehouse_tables(spark, folder), personal)


# ------------------------------------------------------------ settlements


def _order_balances(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return settlements.order_balances(clean["orders"], clean["payments"], read_table(spark, folder, "settlements"))


def run_reconcile_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's billed, charged and refunded money. Movements that cannot be used are
    written to a quarantine table, and those without a known payment to a follow-up table."""
    movements = read_table(spark, folder, "settlements")
    out = scratch_dir(spark, "settlements")
    files.write_table(settlements.invalid_movements(movements), f"{out}/quarantine", "parquet")
    payments = clean_tables(spark, folder)["payments"]
    files.write_table(settlements.unmatched_movements(movements, payments), f"{out}/follow_up", "parquet")
    return settlements.reconciled_orders(_order_balances(spark, folder))


def run_revenue_after_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Money billed, charged, refunded and kept per month of order."""
    return settlements.revenue_after_refunds(_order_balances(spark, folder))


def run_month_close_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's lines and revenue as known when it closed, and as known now."""
    return restatement.month_close_restatement(raw_source(spark, folder, "orders"), _orders_rules())


def run_erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of deleted customers erased from three tables written anew."""
    names = ("shoppers", "shopper_updates", "payments", "order_lines")
    return erase_customers({name: read_table(spark, folder, name) for name in names}, scratch_dir(spark, "erasure"))


def run_repair_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and labels spelled unlike the right ones, repaired in four tables written anew."""
    names = ("order_lines", "shoppers", "products", "payments")
    return repair_sources({name: read_table(spark, folder, name) for name in names}, scratch_dir(spark, "repair"))


def run_order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """The day of each step of every order, and the last step it reached."""
    clean = clean_tables(spark, folder)
    return order_steps.order_lifecycle(clean["orders"], clean["payments"], clean["shipping"], read_table(spark, folder, "settlements"))


def run_product_profit(spark: SparkSession, folder: str) -> DataFrame:
    """What each product earned after discounts, refunds, shipping and the cost of goods."""
    clean = clean_tables(spark, folder)
    return order_steps.product_profit(clean["orders"], clean["products"], clean["shipping"], _order_balances(spark, folder))


# -------------------------------------------------------------- customers


def run_link_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The person behind each customer id."""
    return people.link_customers(people.customer_records(clean_tables(spark, folder)["customers"], customer_changes(spark, folder)))


def run_anonymous_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    """Customer figures in groups of at least ten customers."""
    clean = clean_tables(spark, folder)
    return anonymous.anonymous_customer_report(clean["orders"], clean["customers"])


def run_recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products to offer each buyer next, and the same for the latest 28 days as a check."""
    clean = clean_tables(spark, folder)
    return recommend.recommend_products(clean["orders"], clean["customers"], clean["products"])


# ----------------------------------------------------------------- models


def run_customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.customer_clusters(clean_tables(spark, folder)["orders"])


def run_churn_model(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return models.churn_model(clean["orders"], clean["customers"])


def run_churn_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return models.churn_model_evaluation(clean["orders"], clean["customers"])


def run_return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return models.return_risk_model(clean["shipping"], clean["orders"], clean["products"], clean["customers"])


def run_payment_failure_model(spark: SparkSession, folder: str) -> DataFrame:
    clean = clean_tables(spark, folder)
    return models.payment_failure_model(clean["payments"], clean["orders"], clean["customers"])


def run_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product expected in the next 28 days, and in the latest 28 as a check."""
    return forecast.demand_forecast(clean_tables(spark, folder)["orders"])


# ------------------------------------------------------ files and the job


def run_read_csv(spark: SparkSession, folder: str) -> DataFrame:
    """order_lines written as CSV with a header row, read back with its declared schema."""
    path = f"{scratch_dir(spark, 'read-csv')}/order_lines"
    files.write_table(read_table(spark, folder, "order_lines"), path, "csv")
    return files.read_csv(spark, path, ORDER_LINES)


def run_read_json(spark: SparkSession, folder: str) -> DataFrame:
    """shoppers written as JSON lines, read back with a declared schema."""
    path = f"{scratch_dir(spark, 'read-json')}/shoppers"
    files.write_table(read_table(spark, folder, "shoppers"), path, "json")
    return files.read_json(spark, path, SHOPPERS)


def run_read_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """payments as stored, with the embedded schema."""
    return files.read_parquet(spark, f"{folder.rstrip('/')}/payments.parquet", PAYMENTS)


def _exported_sources(spark: SparkSession, folder: str, purpose: str) -> tuple[str, dict]:
    root = scratch_dir(spark, purpose)
    return root, wj.export_sources(raw_sources(spark, folder), f"{root}/sources", DEFAULT_SOURCE_FORMATS)


def run_ingest_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The five sources written in their formats, read back, with counts."""
    _, sources = _exported_sources(spark, folder, "ingest")
    tables = wj.ingest_sources(spark, sources)
    return wj.ingest_manifest(tables, {n: s["format"] for n, s in sources.items()})


def run_write_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The six masked warehouse tables overwritten and read back."""
    out = f"{scratch_dir(spark, 'warehouse')}/warehouse"
    back = wj.write_warehouse(warehouse_tables(spark, folder), out, "parquet")
    return wj.table_manifest(back, "table_name", True)


def run_write_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen KPI tables overwritten and read back."""
    out = f"{scratch_dir(spark, 'kpis')}/kpis"
    back = wj.write_kpis(kpi_tables(spark, folder, shared_fact=True), out, "parquet")
    return wj.table_manifest(back, "kpi_name", False)


def run_warehouse_job(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job over the raw tables exported in the formats the job receives."""
    root, sources = _exported_sources(spark, folder, "job")
    job = {
        "sources": sources,
        "rules": DEFAULT_RULES,
        "masking": DEFAULT_MASKING,
        "output": {"warehouse_path": f"{root}/warehouse", "kpi_path": f"{root}/kpis", "format": "parquet"},
        "as_of": DEFAULT_AS_OF,
    }
    return wj.run_warehouse_job(spark, job)


# ------------------------------------------------------ customer changes


def run_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers with the whole change feed merged."""
    return customers.upsert_customers(clean_tables(spark, folder)["customers"], customer_changes(spark, folder))


def run_customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every dated version of every customer record."""
    return customers.customer_history(clean_tables(spark, folder)["customers"], customer_changes(spark, folder))


def run_refresh_sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Sales tied to the customer record valid on their order day, from a store that takes
    in the days one after the other; a quarter of a year shares a commit to catch up."""
    store = SalesHistory(spark, scratch_dir(spark, "sales-history"), _orders_rules(), DEFAULT_MASKING)
    store.start(clean_tables(spark, folder)["customers"])
    store.load_days(raw_source(spark, folder, "orders"), customer_changes(spark, folder), days_per_commit=92)
    return store.sales()


__all__ = [n for n in dir() if n.startswith("run_")] + ["clean_tables", "star_tables", "warehouse_tables"]
