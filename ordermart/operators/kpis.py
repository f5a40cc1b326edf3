"""Revenue, customer and product KPIs over the warehouse tables.

Each KPI is a function of the warehouse tables it reads and returns a lazy
DataFrame. Conventions:

- "net" is ``net_amount``; sums skip NULLs and are NULL when nothing is summed.
- ``avg_order_value`` in the monthly, segment and customer KPIs is a mean per
  fact *line*; only ``kpi_aov`` averages per order.
- Unmatched keys form one NULL group (all unknown customers are one buyer).
- Where a KPI reports per product or per customer, the fact is aggregated by
  the surrogate key first and joined to the dimension afterwards, so the join
  sees one row per key instead of every fact row. Distinct order counts cannot
  be summed across keys, so KPIs that need them join first.
- Scalars (totals, latest day) stay inside the plan as scalar subqueries:
  one-row aggregates that Spark evaluates once, with no join.
- What several KPIs add up from the fact is one small table: sums over orders, per
  buyer and per product. A KPI takes it as an optional argument, so that KPIs
  written together read the fact once for all of them; alone, it builds its own.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.rounding import round_half_even_exact, round_half_up
from ordermart.session import stage

Tables = Mapping[str, DataFrame]
#: Given a table that several KPIs read and its name, returns the table to read.
Share = Callable[[DataFrame, str], DataFrame]

CHURN_DAYS = 90
TOP_K = 10


def _net_sum(alias: str):
    return F.sum("net_amount").alias(alias)


# ------------------------------------------------------------------ revenue


def order_values(fact: DataFrame) -> DataFrame:
    """order_id, its number of fact rows (0 for the NULL id) and the sum of their net
    (NULL when all are NULL)."""
    return fact.groupBy("order_id").agg(_net_sum("order_value"), F.count("order_id").alias("order_rows"))


def order_summary(fact: DataFrame) -> DataFrame:
    """One row over all orders: their total, number, and mean, smallest and largest value."""
    return order_values(fact).agg(
        F.sum("order_value").alias("total_revenue"),
        F.coalesce(F.sum("order_rows"), F.lit(0)).alias("total_orders"),
        F.count("order_id").alias("unique_orders"),
        F.avg("order_value").alias("average_order_value"),
        F.min("order_value").alias("min_order_value"),
        F.max("order_value").alias("max_order_value"),
    )


def kpi_total_revenue(fact: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    summary = order_summary(fact) if summary is None else summary
    return summary.select("total_revenue", "total_orders", "unique_orders")


def kpi_revenue_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    months = dim_date.select("date_key", "year", "month", "month_name")
    return (
        fact.select("date_key", "order_id", "net_amount")
        .join(months, "date_key", "left")
        .groupBy("year", "month", "month_name")
        .agg(
            _net_sum("revenue"),
            F.count_distinct("order_id").alias("num_orders"),
            F.avg("net_amount").alias("avg_order_value"),
        )
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    )


def kpi_revenue_growth(revenue_by_month: DataFrame) -> DataFrame:
    """Growth against the previous row of the monthly table (gaps not filled).

    The window spans the monthly table, whose size is bounded by the number of
    calendar months, so one task is enough.
    """
    w = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())
    prev = F.lag("revenue").over(w)
    return revenue_by_month.select(
        "year",
        "month",
        "month_name",
        "revenue",
        (F.try_divide(F.col("revenue") - prev, prev) * F.lit(100.0)).alias("mom_growth_pct"),
    ).orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first())


def kpi_revenue_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    return (
        fact.select("product_key", "order_id", "net_amount")
        .join(dim_product.select("product_key", "category"), "product_key", "left")
        .groupBy("category")
        .agg(_net_sum("revenue"), F.count_distinct("order_id").alias("num_orders"))
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def kpi_revenue_by_segment(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    return (
        fact.select("customer_key", "order_id", "net_amount")
        .join(dim_customer.select("customer_key", "segment"), "customer_key", "left")
        .groupBy("segment")
        .agg(
            _net_sum("revenue"),
            F.count_distinct("order_id").alias("num_orders"),
            F.avg("net_amount").alias("avg_order_value"),
        )
        .orderBy(F.col("revenue").desc_nulls_last(), F.col("segment").asc_nulls_last())
    )


def kpi_aov(fact: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    summary = order_summary(fact) if summary is None else summary
    return summary.select("average_order_value", "min_order_value", "max_order_value")


# ----------------------------------------------------------------- customer


def buyer_order_counts(fact: DataFrame) -> DataFrame:
    """Per buyer (all NULL keys one buyer): number of distinct orders, net spent and
    mean net of a line."""
    return fact.groupBy("customer_key").agg(
        _net_sum("total_spent"),
        F.count_distinct("order_id").alias("orders"),
        F.avg("net_amount").alias("avg_order_value"),
    )


def kpi_customer_lifetime_value(
    fact: DataFrame, dim_customer: DataFrame, buyers: DataFrame | None = None
) -> DataFrame:
    buyers = buyer_order_counts(fact) if buyers is None else buyers
    return buyers.join(
        dim_customer.select("customer_key", "customer_id", "segment"), "customer_key", "left"
    ).select(
        "customer_key", "customer_id", "segment", "total_spent", F.col("orders").alias("num_orders"), "avg_order_value"
    )


def kpi_customer_acquisition(dim_customer: DataFrame) -> DataFrame:
    return (
        dim_customer.groupBy(
            F.year("signup_date").alias("signup_year"), F.month("signup_date").alias("signup_month")
        )
        .agg(F.count("customer_id").alias("new_customers"))
        .orderBy(F.col("signup_year").asc_nulls_first(), F.col("signup_month").asc_nulls_first())
    )


def buyer_last_days(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Per buyer (all NULL keys one buyer): its latest order day."""
    return (
        fact.select("customer_key", "date_key")
        .join(dim_date.select("date_key", "full_date"), "date_key", "left")
        .groupBy("customer_key")
        .agg(F.max("full_date").alias("last_day"))
    )


def kpi_churn_rate(fact: DataFrame, dim_date: DataFrame, days: int = CHURN_DAYS) -> DataFrame:
    """Share of buyers whose last order is more than ``days`` before the latest
    order in the data. Exactly ``days`` is not churned; a buyer without dated
    rows is counted but never churned. (0, 0, 0.0) when nothing is dated."""
    last = buyer_last_days(fact, dim_date)
    latest = last.agg(F.max("last_day")).scalar()
    counts = last.agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.datediff(latest, "last_day") > days).alias("churned"),
        F.max("last_day").alias("latest"),
    )
    total = F.when(F.col("latest").isNull(), F.lit(0)).otherwise(F.col("buyers")).cast("long")
    churned = F.when(F.col("latest").isNull(), F.lit(0)).otherwise(F.col("churned")).cast("long")
    rate = F.when(total > 0, round_half_even_exact(churned / total * F.lit(100.0))).otherwise(F.lit(0.0))
    return counts.select(
        total.alias("total_customers"),
        churned.alias("churned_customers"),
        rate.cast("double").alias("churn_rate_pct"),
    )


def kpi_repeat_purchase_rate(fact: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    buyers = buyer_order_counts(fact) if buyers is None else buyers
    counts = buyers.agg(
        F.count(F.lit(1)).cast("long").alias("total_customers"),
        F.count_if(F.col("orders") >= 2).cast("long").alias("repeat_customers"),
    )
    rate = F.when(
        F.col("total_customers") > 0,
        round_half_even_exact(F.col("repeat_customers") / F.col("total_customers") * F.lit(100.0)),
    ).otherwise(F.lit(0.0))
    return counts.select("total_customers", "repeat_customers", rate.cast("double").alias("repeat_purchase_rate_pct"))


def kpi_avg_orders_per_customer(fact: DataFrame, buyers: DataFrame | None = None) -> DataFrame:
    buyers = buyer_order_counts(fact) if buyers is None else buyers
    return buyers.agg(
        F.avg("orders").alias("avg_orders_per_customer"),
        F.min("orders").cast("long").alias("min_orders"),
        F.max("orders").cast("long").alias("max_orders"),
    )


# ------------------------------------------------------------------ product


def product_sums(fact: DataFrame) -> DataFrame:
    """Per product key: net, units, number of fact rows and the sum of their discount
    percentages (discount / total x 100, or 0 when the total is not positive)."""
    pct = F.when(
        F.col("total_amount") > 0, F.col("discount_amount") / F.col("total_amount") * F.lit(100.0)
    ).otherwise(F.lit(0.0))
    return fact.groupBy("product_key").agg(
        _net_sum("total_revenue"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.sum(pct).alias("discount_pcts"),
        F.count(F.lit(1)).alias("product_rows"),
    )


def _top_products(products: DataFrame, dim_product: DataFrame, measure: str, k: int) -> DataFrame:
    named = products.select("product_key", measure).join(
        dim_product.select("product_key", "product_id", "product_name", "category"), "product_key", "left"
    )
    return (
        named.orderBy(F.col(measure).desc_nulls_last(), F.col("product_id").asc_nulls_last())
        .limit(k)
        .select("product_id", "product_name", "category", measure)
    )


def kpi_top_products_by_revenue(
    fact: DataFrame, dim_product: DataFrame, k: int = TOP_K, products: DataFrame | None = None
) -> DataFrame:
    return _top_products(product_sums(fact) if products is None else products, dim_product, "total_revenue", k)


def kpi_top_products_by_quantity(
    fact: DataFrame, dim_product: DataFrame, k: int = TOP_K, products: DataFrame | None = None
) -> DataFrame:
    return _top_products(product_sums(fact) if products is None else products, dim_product, "total_quantity", k)


def kpi_product_profit_margin(dim_product: DataFrame) -> DataFrame:
    margin = F.try_divide(F.col("unit_price") - F.col("cost_price"), F.col("unit_price")) * F.lit(100.0)
    return dim_product.select(
        "product_id",
        "product_name",
        "category",
        "unit_price",
        "cost_price",
        round_half_up(margin).alias("profit_margin_pct"),
    ).orderBy(F.col("profit_margin_pct").desc_nulls_last(), F.col("product_id").asc_nulls_last())


def _category_of_fact(products: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The fact added up by product key, with the category attached."""
    return products.join(dim_product.select("product_key", "category"), "product_key", "left")


def kpi_category_contribution(
    fact: DataFrame, dim_product: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Category share of total net. The total is a one-row aggregate over the same
    products, replaced by 1 when it is NULL or 0."""
    products = product_sums(fact) if products is None else products
    per_category = (
        _category_of_fact(products, dim_product)
        .groupBy("category")
        .agg(F.sum("total_revenue").alias("category_revenue"))
    )
    total = products.agg(F.sum("total_revenue").alias("_total")).select(
        F.coalesce(F.when(F.col("_total") != 0, F.col("_total")), F.lit(1.0))
    )
    return (
        per_category.select(
            "category",
            "category_revenue",
            round_half_up(F.col("category_revenue") / total.scalar() * F.lit(100.0)).alias("contribution_pct"),
        )
        .orderBy(F.col("contribution_pct").desc_nulls_last(), F.col("category").asc_nulls_last())
    )


def kpi_avg_discount_by_category(
    fact: DataFrame, dim_product: DataFrame, products: DataFrame | None = None
) -> DataFrame:
    """Unweighted mean over lines of discount / total x 100 (0 when the total is
    not positive), per category."""
    return (
        _category_of_fact(product_sums(fact) if products is None else products, dim_product)
        .groupBy("category")
        .agg((F.sum("discount_pcts") / F.sum("product_rows")).alias("_avg"))
        .select("category", round_half_up(F.col("_avg")).alias("avg_discount_pct"))
        .orderBy(F.col("category").asc_nulls_first())
    )


# -------------------------------------------------------------------- suite

REVENUE = "revenue"
CUSTOMER = "customer"
PRODUCT = "product"


def _each_its_own(table: DataFrame, name: str) -> DataFrame:
    """Nothing is shared: every KPI computes the table within its own plan."""
    return table


def revenue_kpis(t: Tables, share: Share = _each_its_own) -> dict[str, DataFrame]:
    fact = t["fact_orders"]
    summary = share(order_summary(fact), "order-summary")
    by_month = share(kpi_revenue_by_month(fact, t["dim_date"]), "revenue-by-month")
    return {
        "kpi_total_revenue": kpi_total_revenue(fact, summary),
        "kpi_revenue_by_month": by_month.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()),
        "kpi_revenue_growth": kpi_revenue_growth(by_month),
        "kpi_revenue_by_category": kpi_revenue_by_category(fact, t["dim_product"]),
        "kpi_revenue_by_segment": kpi_revenue_by_segment(fact, t["dim_customer"]),
        "kpi_aov": kpi_aov(fact, summary),
    }


def customer_kpis(t: Tables, share: Share = _each_its_own) -> dict[str, DataFrame]:
    fact = t["fact_orders"]
    buyers = share(buyer_order_counts(fact), "buyers")
    return {
        "kpi_customer_lifetime_value": kpi_customer_lifetime_value(fact, t["dim_customer"], buyers),
        "kpi_customer_acquisition": kpi_customer_acquisition(t["dim_customer"]),
        "kpi_churn_rate": kpi_churn_rate(fact, t["dim_date"]),
        "kpi_repeat_purchase_rate": kpi_repeat_purchase_rate(fact, buyers),
        "kpi_avg_orders_per_customer": kpi_avg_orders_per_customer(fact, buyers),
    }


def product_kpis(t: Tables, share: Share = _each_its_own) -> dict[str, DataFrame]:
    fact, dim_product = t["fact_orders"], t["dim_product"]
    products = share(product_sums(fact), "products")
    return {
        "kpi_top_products_by_revenue": kpi_top_products_by_revenue(fact, dim_product, products=products),
        "kpi_top_products_by_quantity": kpi_top_products_by_quantity(fact, dim_product, products=products),
        "kpi_product_profit_margin": kpi_product_profit_margin(dim_product),
        "kpi_category_contribution": kpi_category_contribution(fact, dim_product, products),
        "kpi_avg_discount_by_category": kpi_avg_discount_by_category(fact, dim_product, products),
    }


KPI_FAMILIES: dict[str, Callable[[Tables, Share], dict[str, DataFrame]]] = {
    REVENUE: revenue_kpis,
    CUSTOMER: customer_kpis,
    PRODUCT: product_kpis,
}


def kpi_suite(
    tables: Tables,
    families: Sequence[str | Callable[[Tables], Mapping[str, DataFrame]]] | None = None,
    together: bool = False,
) -> dict[str, DataFrame]:
    """Compute the chosen families and merge them by name, later names winning.

    None or an empty list means all three built-in families. A family may also
    be a callable ``tables -> {name: DataFrame}`` (a custom KPI family).

    With ``together``, for KPIs that are all going to be read, the calendar and the
    sums that several of them share are computed first, once, and staged.
    Otherwise nothing runs until a KPI is read.
    """
    chosen = list(families) if families else [REVENUE, CUSTOMER, PRODUCT]
    if together and "dim_date" in tables:
        tables = {**tables, "dim_date": stage(tables["dim_date"], "calendar")}
    out: dict[str, DataFrame] = {}
    for fam in chosen:
        if callable(fam):
            out.update(fam(tables))
        elif fam in KPI_FAMILIES:
            out.update(KPI_FAMILIES[fam](tables, stage if together else _each_its_own))
        else:
            raise ValueError(f"Unknown KPI family: {fam!r}")
    return out
