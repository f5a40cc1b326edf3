"""Data-quality and business reports over the raw, clean and warehouse tables.

All reports aggregate before they join: per-key counts are computed with
map-side partial aggregation first, so a hot key (the shared guest account, a
best-selling product, a common country) reaches the shuffle as one row per map
task rather than as all of its rows.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date, utc_day
from ordermart.operators.numbering import with_global_position
from ordermart.schemas import SOURCE_KEYS, SOURCE_ORDER, WAREHOUSE_TABLES
from ordermart.session import checkpoint_root, stage


def _union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ordered_sources(names) -> list[str]:
    return [n for n in SOURCE_ORDER if n in names] + sorted(n for n in names if n not in SOURCE_ORDER)


# ------------------------------------------------------------ data quality


def duplicate_report(raw: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Per source: all rows, distinct whole rows and distinct key values.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, and a NULL
    key counts as one value. Repeated rows collapse map-side.
    """
    keys = SOURCE_KEYS if keys is None else keys
    parts = []
    for name in _ordered_sources(raw):
        df = raw[name]
        rows = df.groupBy(*df.columns).count().agg(F.count(F.lit(1))).scalar()
        key_vals = df.groupBy(*keys[name]).count().agg(F.count(F.lit(1))).scalar()
        parts.append(
            df.agg(F.count(F.lit(1)).alias("total_rows")).select(
                F.lit(name).alias("source"),
                F.col("total_rows").cast("long"),
                rows.cast("long").alias("distinct_rows"),
                key_vals.cast("long").alias("distinct_keys"),
            )
        )
    return _union_all(parts)


def _entry(kind: str, id_col: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), id_col.cast("string").alias("id"))


def orphan_report(clean: Mapping[str, DataFrame]) -> DataFrame:
    """Broken references between the cleaned sources, as seven named counts.

    Every reference is an entry ``(kind, id)``: each line gives its customer
    id, product id and (twice, once to check against payments and once
    against shipments) its order id, plus a marker when its order day is
    unreadable; each customer, product, payment and shipment gives the id it
    answers to. Both sides are counted per entry (one shuffle each, combined
    map-side, so a very common id travels as one row per task) and matched
    with one full outer join; NULL ids never match, so they count as broken.
    The cleaned lines are therefore computed once for all seven checks.
    """
    lines, customers, products = clean["orders"], clean["customers"], clean["products"]
    payments, shipments = clean["payments"], clean["shipping"]

    line_entries = F.array(
        _entry("customer", F.col("customer_id")),
        _entry("product", F.col("product_id")),
        _entry("payment", F.col("order_id")),
        _entry("shipment", F.col("order_id")),
        F.when(leading_date("order_date").isNull(), _entry("bad_date", F.lit(None))),
    )
    from_lines = (
        lines.select(F.inline(F.filter(line_entries, lambda e: e.isNotNull())))
        .groupBy("kind", "id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    references = _union_all(
        [
            customers.select(F.inline(F.array(_entry("customer", F.col("customer_id"))))),
            products.select(F.inline(F.array(_entry("product", F.col("product_id"))))),
            payments.select(F.inline(F.array(_entry("payment", F.col("order_id"))))),
            shipments.select(F.inline(F.array(_entry("shipment", F.col("order_id"))))),
        ]
    )
    known = references.groupBy("kind", "id").agg(F.count(F.lit(1)).alias("refs"))
    joined = from_lines.join(known, ["kind", "id"], "full_outer")

    kind = F.col("kind")
    line_only = F.col("refs").isNull()
    reference_only = F.col("lines").isNull()

    def total(cond: Column, value: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col(value))), F.lit(0)).cast("long")

    checks = [
        ("line_unknown_customer", total((kind == "customer") & line_only, "lines")),
        ("line_unknown_product", total((kind == "product") & line_only, "lines")),
        ("line_bad_order_date", total(kind == "bad_date", "lines")),
        ("order_without_payment", F.count_if((kind == "payment") & line_only).cast("long")),
        ("order_without_shipment", F.count_if((kind == "shipment") & line_only).cast("long")),
        ("payment_unknown_order", total((kind == "payment") & reference_only, "refs")),
        ("shipment_unknown_order", total((kind == "shipment") & reference_only, "refs")),
    ]
    counts = joined.agg(*[value.alias(name) for name, value in checks])
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(name).alias("row_count")) for name, _ in checks]
    return counts.select(F.inline(F.array(*rows)))


def landing_lag_histogram(order_lines: DataFrame) -> DataFrame:
    """Lines per whole-day lag between order day and UTC landing day (NULL
    when the order day is unknown). Counts sum to the input's row count."""
    lag = F.datediff(utc_day("ingested_at"), leading_date("order_date")).cast("int")
    return order_lines.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).cast("long").alias("row_count"))


# ------------------------------------------------------------- operations


def delivery_performance(shipping_rows: DataFrame) -> DataFrame:
    """Per (carrier, shipping_mode): shipments, delivered, returned and days in
    transit. ``shipping_rows`` has the shipping dimension's columns."""
    days = F.col("delivery_days")
    return shipping_rows.groupBy("carrier", "shipping_mode").agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        F.count_if(F.col("status") == "Delivered").cast("long").alias("delivered"),
        F.count_if(F.col("status") == "Returned").cast("long").alias("returned"),
        F.avg(days).cast("double").alias("avg_delivery_days"),
        F.max(days).cast("int").alias("max_delivery_days"),
    )


def payment_status_summary(payment_rows: DataFrame) -> DataFrame:
    """Per (payment_method, payment_status) as stored: payments and distinct orders."""
    return payment_rows.groupBy("payment_method", "payment_status").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.count_distinct("order_id").cast("long").alias("orders"),
    )


def refund_report(lines: DataFrame, payments: DataFrame, shipments: DataFrame) -> DataFrame:
    """Returned shipments and failed payments per month of order.

    The inputs are cleaned. The month is that of the order's first day, NULL for
    orders without a line or a valid day. Revenue is the net amount of the orders
    touched, each order line counted once in each column, however often the order was
    returned or its payment failed.
    """
    net = line_amount_columns()["net_amount"]
    orders = lines.groupBy("order_id").agg(
        F.min(leading_date("order_date")).alias("day"), F.sum(F.when(~F.isnan(net), net)).alias("net")
    )
    returned = shipments.where("status = 'Returned'").groupBy("order_id").agg(F.count(F.lit(1)).alias("returned"))
    failed = payments.where("payment_status = 'Failed'").groupBy("order_id").agg(F.count(F.lit(1)).alias("failed"))
    touched = returned.join(failed, "order_id", "full").join(orders, "order_id", "left")
    revenue = lambda of: F.coalesce(F.sum(F.when(of, F.col("net"))), F.lit(0.0))
    return touched.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        F.coalesce(F.sum("returned"), F.lit(0)).cast("long").alias("returned_shipments"),
        F.coalesce(F.sum("failed"), F.lit(0)).cast("long").alias("failed_payments"),
        revenue(F.col("returned").isNotNull()).alias("returned_revenue"),
        revenue(F.col("failed").isNotNull()).alias("failed_revenue"),
        revenue(F.lit(True)).alias("touched_revenue"),
    )


# -------------------------------------------------------------- customers


def _dated_buyer_rows(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows with a known customer and order day, with the day's calendar
    attributes. The join strategy is left to adaptive execution, which
    broadcasts the calendar once its measured size is under the threshold."""
    days = dim_date.select("date_key", "full_date", "year", "month")
    return fact.where(F.col("customer_key").isNotNull() & F.col("date_key").isNotNull()).join(days, "date_key")


def monthly_active_buyers(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Distinct known buyers per calendar month of order."""
    buyer_months = _dated_buyer_rows(fact, dim_date).select("year", "month", "customer_key").distinct()
    return buyer_months.groupBy("year", "month").agg(F.count(F.lit(1)).cast("long").alias("buyers"))


def approx_monthly_buyers(fact: DataFrame, dim_date: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct known buyers per month.

    The sketch's relative standard error is ``rsd``; registers merge by max,
    so the estimate does not depend on partitioning or task order.
    """
    return (
        _dated_buyer_rows(fact, dim_date)
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_key", rsd).cast("double").alias("buyers_estimate"))
    )


def _month_index(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def cohort_retention(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Buyers of each first-order-month cohort active in each later month.

    Work is on distinct (buyer, month) pairs, so a buyer with many lines (the
    guest account) contributes at most one row per month.
    """
    pairs = (
        _dated_buyer_rows(fact, dim_date)
        .select("customer_key", _month_index(F.col("year"), F.col("month")).alias("m"))
        .distinct()
    )
    cohorts = pairs.groupBy("customer_key").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        pairs.join(cohorts, "customer_key")
        .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_buyers"))
    )
    return active.join(sizes, "cohort").select(
        (F.floor(F.col("cohort") / 12)).cast("int").alias("cohort_year"),
        (F.pmod(F.col("cohort"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        F.col("months_since").cast("int"),
        F.col("cohort_size").cast("long"),
        F.col("active_buyers").cast("long"),
    )


QUINTILES = 5


def quintile_thresholds(values: DataFrame, value_col: str, tie_col: str, parts: int = QUINTILES) -> DataFrame:
    """One row with the values at the rank boundaries of ``parts`` equal shares.

    For s = 1..parts-1, column ``t{s}`` holds the value at 0-based position
    ceil(s * n / parts) - 1 of the non-NULL values in ascending order. A value
    v then has at least s * n / parts values strictly below it exactly when
    v > t{s}. Positions come from range partitioning, not a one-task window.
    """
    present = values.where(F.col(value_col).isNotNull()).select(value_col, tie_col)
    positioned = with_global_position(present, [F.col(value_col).asc(), F.col(tie_col).asc()], "_pos")
    n = positioned.agg(F.count(F.lit(1))).scalar()
    return positioned.agg(
        *[
            F.max(F.when(F.col("_pos") == _ceil_share(n, s, parts) - 1, F.col(value_col))).alias(f"t{s}")
            for s in range(1, parts)
        ]
    )


def _ceil_share(n: Column, s: int, parts: int) -> Column:
    """ceil(s * n / parts) in exact integer arithmetic."""
    return F.floor((F.lit(s) * n + F.lit(parts - 1)) / F.lit(parts)).cast("long")


def rfm_scores(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every known buyer, each scored
    1..5 by the share of buyers with a strictly smaller value (recency
    reversed, so recent buyers score 5). Equal values get equal scores."""
    days = dim_date.select("date_key", "full_date")
    rows = fact.where(F.col("customer_key").isNotNull()).join(days, "date_key", "left")
    latest = fact.join(days, "date_key").agg(F.max("full_date")).scalar()
    per_buyer = rows.groupBy("customer_key").agg(
        F.max("full_date").alias("_last"),
        F.count_distinct("order_id").cast("long").alias("frequency"),
        F.sum("net_amount").cast("double").alias("monetary"),
    )
    per_buyer = per_buyer.select(
        F.col("customer_key").cast("long"),
        F.datediff(latest, "_last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    ).checkpoint(eager=True)

    # One small job per measure, submitted together: each thresholds row holds
    # QUINTILES - 1 values.
    measures = ("recency_days", "frequency", "monetary")
    with ThreadPoolExecutor(max_workers=len(measures)) as pool:
        rows = pool.map(lambda m: quintile_thresholds(per_buyer, m, "customer_key").first(), measures)
        found = dict(zip(measures, rows))

    def score(value: str) -> Column:
        t = found[value]
        above = [F.when(F.col(value) > F.lit(t[f"t{s}"]), 1).otherwise(0) for s in range(1, QUINTILES)]
        total = above[0]
        for a in above[1:]:
            total = total + a
        return F.when(F.col(value).isNotNull(), F.lit(1) + total)

    return per_buyer.select(
        "customer_key",
        "recency_days",
        "frequency",
        "monetary",
        (F.lit(QUINTILES + 1) - score("recency_days")).cast("int").alias("r_score"),
        score("frequency").cast("int").alias("f_score"),
        score("monetary").cast("int").alias("m_score"),
    )


# --------------------------------------------------------------- products


def product_affinity(clean_lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` product pairs found together in the most orders.

    Baskets are distinct (order_id, product_id) pairs, self-joined on order_id
    with product_a < product_b, so each order contributes each of its pairs
    once. The join is a sort-merge on order_id: adaptive execution splits an
    unusually large order across tasks. Pair counts are partially aggregated
    before their shuffle, and the top ``k`` is a bounded per-task heap.
    """
    baskets = clean_lines.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    a = baskets.select("order_id", F.col("product_id").alias("product_a"))
    b = baskets.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counts = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).cast("long").alias("orders"))
    return counts.orderBy(
        F.col("orders").desc(), F.col("product_a").asc(), F.col("product_b").asc()
    ).limit(k)


def _place(hash_number: int, buckets: int) -> Column:
    """The bucket of a product under one of several independent hashes."""
    return F.pmod(F.xxhash64("product_key", F.lit(hash_number)), F.lit(buckets))


def in_heavy_buckets(rows: DataFrame, counters: DataFrame, min_units: Column, hashes: int, buckets: int) -> DataFrame:
    """The rows of products whose bucket holds at least ``min_units`` under every hash."""
    heavy = counters.where(F.col("units") >= min_units)
    for i in range(hashes):
        full = heavy.where(F.col("hash") == i).select(F.col("bucket").alias(f"_bucket_{i}"))
        rows = rows.join(F.broadcast(full), _place(i, buckets) == F.col(f"_bucket_{i}"), "left_semi")
    return rows


def heavy_hitter_products(fact: DataFrame, min_share: float = 0.01, buckets: int = 4096, hashes: int = 4) -> DataFrame:
    """Products whose units are at least ``min_share`` of all units sold.

    A first pass adds up units in a fixed number of counters: every product has one
    bucket under each of several hashes. A product can only reach the share if all its
    buckets do, and at most ``1 / min_share`` buckets of a hash do, so a light product is
    taken for a heavy one about once in three million. The second pass totals only the
    products left, so the quantities reported are exact, and neither pass holds the
    catalogue.
    """
    rows = fact.where(F.col("product_key").isNotNull() & F.col("quantity").isNotNull()).select("product_key", "quantity")
    places = F.array(*[F.struct(F.lit(i).alias("hash"), _place(i, buckets).alias("bucket")) for i in range(hashes)])
    counters = stage(rows.select("quantity", F.inline(places)).groupBy("hash", "bucket").agg(F.sum("quantity").alias("units")), "counters")
    min_units = F.lit(min_share) * counters.where("hash = 0").agg(F.sum("units")).scalar()
    per_product = in_heavy_buckets(rows, counters, min_units, hashes, buckets).groupBy("product_key").agg(F.sum("quantity").alias("_units"))
    return per_product.where(F.col("_units") >= min_units).select(
        F.col("product_key").cast("long"), F.col("_units").cast("double").alias("est_quantity")
    )


def order_value_quantiles(
    fact: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), max_error: float = 0.001, bins: int = 1024
) -> DataFrame:
    """For each quantile q, an order value close to rank q * n in ascending order.

    Order values are per-order sums of net (orders with no net left out). They are
    counted in a fixed number of equal bins, and only the bin that holds the wanted
    rank is divided again, until it holds at most ``max_error`` of all values or one
    value alone; its largest value is the answer. Nothing is sorted, at most ``bins``
    counts reach the driver at a time, and every run gives the same answer. Values
    beyond 8e307, infinity and NaN share the outermost bin. No values: no rows.
    """
    checkpoint_root(fact.sparkSession)
    largest = F.lit(8e307)
    per_order = fact.groupBy("order_id").agg(F.sum("net_amount").alias("order_value"))
    values = (
        per_order.where(F.col("order_value").isNotNull())
        .select("order_value", F.greatest(F.least("order_value", largest), -largest).alias("_at"))
        .checkpoint()
    )

    def counted(low: float, high: float) -> list[Row]:
        width = high / bins - low / bins
        place = F.least(F.floor((F.col("_at") - low) / width), F.lit(bins - 1)) if width > 0 else F.lit(0)
        within = values.where(F.col("_at").between(low, high)).groupBy(place.alias("_bin"))
        return within.agg(
            F.count(F.lit(1)).alias("n"), F.min("_at").alias("low"), F.max("_at").alias("high"), F.max("order_value").alias("value")
        ).orderBy("_bin").collect()

    ends = values.agg(F.count(F.lit(1)).alias("n"), F.min("_at").alias("low"), F.max("_at").alias("high")).first()
    whole = counted(ends.low, ends.high) if ends.n else []

    def value_at(rank: int) -> float:
        found = whole
        while True:
            for part in found:
                if rank <= part.n:
                    break
                rank -= part.n
            if part.n <= max_error * ends.n or part.low == part.high:
                return part.value
            found = counted(part.low, part.high)

    answers = [(float(q), value_at(max(1, math.ceil(q * ends.n)))) for q in quantiles] if whole else []
    return fact.sparkSession.createDataFrame(answers, "quantile double, order_value double")


# ------------------------------------------------------------------ privacy


def personal_values(shoppers: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct raw personal values: emails, phones, addresses and card numbers."""
    parts = [shoppers.select(F.col(c).alias("value")) for c in ("email", "phone", "address")]
    parts.append(payments.select(F.col("card_number").alias("value")))
    return _union_all(parts).where(F.col("value").isNotNull()).distinct()


def pii_leak_check(tables: Mapping[str, DataFrame], personal: DataFrame) -> DataFrame:
    """Per text column of the given tables: rows whose value equals a raw
    personal value exactly.

    Each table's text columns are unpivoted and counted per distinct value
    first, so a common value (a country, a status) is one row when it meets
    the personal values in the join.
    """
    names = [n for n in WAREHOUSE_TABLES if n in tables] + sorted(n for n in tables if n not in WAREHOUSE_TABLES)
    listing, counted = [], []
    for name in names:
        df = tables[name]
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        if not text_cols:
            continue
        listing.extend((name, i, c) for i, c in enumerate(text_cols))
        pairs = ", ".join(f"'{c}', `{c}`" for c in text_cols)
        counted.append(
            df.select(F.expr(f"stack({len(text_cols)}, {pairs}) AS (column_name, value)"))
            .where(F.col("value").isNotNull())
            .groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("_n"))
            .select(F.lit(name).alias("table_name"), "column_name", "value", "_n")
        )
    spark = personal.sparkSession
    columns = spark.createDataFrame(listing, "table_name string, position int, column_name string")
    if not counted:
        return columns.select("table_name", "column_name", F.lit(0).cast("long").alias("leaked"))
    hits = (
        _union_all(counted)
        .join(personal, "value", "left_semi")
        .groupBy("table_name", "column_name")
        .agg(F.sum("_n").alias("_hits"))
    )
    return columns.join(hits, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("_hits", F.lit(0)).cast("long").alias("leaked")
    )
