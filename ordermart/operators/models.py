"""Learned scores over the clean tables: buyer clusters, churn, return risk and
payment failure.

Features come from DataFrame aggregations that combine map-side before every
shuffle, so the shared guest account (a tenth of all lines) reaches a shuffle
as one row per map task. Feature rows are checkpointed to the shared folder
before fitting, because every estimator passes over them many times. The
estimators are Spark ML's: k-means with k-means|| seeding, and logistic
regression fitted by L-BFGS over tree-aggregated gradients. Only cluster
centres and coefficients, a few dozen numbers, reach the driver.

Buyers are identified by their customer id trimmed and upper-cased, so the
dirty spellings of one id (lower case, a leading space) count as one buyer.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.amounts import line_amount_columns
from ordermart.functions.dates import leading_date

log = logging.getLogger(__name__)

CHURN_HORIZON_DAYS = 90
CHURN_TRAINING_WINDOWS = 4
CLUSTER_COUNT = 4
SEED = 7
HOLDOUT_PERCENT = 20


def buyer_key(col: str | Column) -> Column:
    """A customer id trimmed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def _status(col: str) -> Column:
    return F.lower(F.trim(F.col(col)))


def holdout(key: str | Column, percent: int = HOLDOUT_PERCENT) -> Column:
    """True for a fixed ``percent`` of keys, chosen by hash: the rows held out
    from fitting to measure a model, the same on every run."""
    c = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.xxhash64(c), F.lit(100)) < F.lit(percent)


def _warn_unsettled(name: str, passes: int, limit: int) -> None:
    if passes >= limit:
        log.warning("%s had not settled after %d passes", name, passes)


def _checkpointed(df: DataFrame) -> DataFrame:
    from ordermart.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ------------------------------------------------------------- order rows


def buyer_orders(clean_lines: DataFrame) -> DataFrame:
    """One row per (buyer, order): the order's day (its earliest valid line
    date), net value and units. Lines without a buyer or a valid date are left
    out; a NULL net amount counts as zero."""
    amounts = line_amount_columns()
    lines = clean_lines.select(
        buyer_key("customer_id").alias("customer_id"),
        "order_id",
        leading_date("order_date").alias("order_day"),
        F.coalesce(amounts["net_amount"], F.lit(0.0)).alias("net"),
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"),
    ).where(F.col("customer_id").isNotNull() & (F.col("customer_id") != "") & F.col("order_day").isNotNull())
    return lines.groupBy("customer_id", "order_id").agg(
        F.min("order_day").alias("order_day"),
        F.sum("net").cast("double").alias("order_value"),
        F.sum("quantity").cast("long").alias("units"),
    )


def order_summary(clean_lines: DataFrame, clean_products: DataFrame | None = None) -> DataFrame:
    """One row per order: buyer, net value, units, lines and distinct products;
    with the product master also the category of its largest line
    (``unknown`` without one).

    Lines are joined to the product master on product_id; a best-selling
    product is a hot key there, which adaptive execution splits (or the
    product side is broadcast once its measured size is under the threshold).
    """
    amounts = line_amount_columns()
    lines = clean_lines.select(
        "order_id",
        "product_id",
        buyer_key("customer_id").alias("customer_id"),
        F.coalesce(amounts["net_amount"], F.lit(0.0)).alias("net"),
        F.coalesce(F.col("quantity"), F.lit(0)).alias("quantity"),
    )
    measures = [
        F.max("customer_id").alias("customer_id"),
        F.sum("net").cast("double").alias("order_value"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.count_distinct("product_id").cast("long").alias("products"),
    ]
    if clean_products is not None:
        categories = clean_products.groupBy("product_id").agg(
            F.min(F.lower(F.trim("category"))).alias("category")
        )
        lines = lines.join(categories, "product_id", "left")
        top = F.max_by("category", F.struct("net", "product_id"))
        measures.append(F.coalesce(top, F.lit("unknown")).alias("top_category"))
    return lines.groupBy("order_id").agg(*measures)


def buyer_segments(clean_customers: DataFrame) -> DataFrame:
    """One row per buyer key: its segment in lower case, ``unknown`` when NULL."""
    return clean_customers.groupBy(buyer_key("customer_id").alias("customer_id")).agg(
        F.coalesce(F.min(F.lower(F.trim("segment"))), F.lit("unknown")).alias("segment")
    )


def with_segment(rows: DataFrame, clean_customers: DataFrame) -> DataFrame:
    return rows.join(buyer_segments(clean_customers), "customer_id", "left").withColumn(
        "segment", F.coalesce("segment", F.lit("unknown"))
    )


# --------------------------------------------------------------- clusters


def buyer_rfm(orders: DataFrame) -> DataFrame:
    """Recency (days before the latest order day in the data), frequency
    (orders) and monetary value (net spend) of every buyer."""
    latest = orders.agg(F.max("order_day")).scalar()
    per_buyer = orders.groupBy("customer_id").agg(
        F.max("order_day").alias("_last"),
        F.count(F.lit(1)).cast("long").alias("frequency"),
        F.sum("order_value").cast("double").alias("monetary"),
    )
    return per_buyer.select(
        "customer_id",
        F.datediff(latest, "_last").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def cluster_inputs(rfm: DataFrame) -> DataFrame:
    return rfm.select(
        "*",
        F.col("recency_days").cast("double").alias("recency_days_f"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("log_monetary"),
    )


def fit_clusters(
    rfm: DataFrame, k: int = CLUSTER_COUNT, seed: int = SEED, max_iter: int = 1000, tol: float = 1e-6
) -> tuple[PipelineModel, list[int]]:
    """Fit k-means on standardised recency, log frequency and log spend, run
    until no centre moves more than ``tol``. If ``max_iter`` passes do not get there,
    a warning says so.

    Returns the fitted pipeline and the relabelling that numbers clusters by
    ascending centre spend, so cluster 0 holds the lowest spenders on every run.
    """
    assembler = VectorAssembler(
        inputCols=["recency_days_f", "log_frequency", "log_monetary"], outputCol="_raw_features"
    )
    scaler = StandardScaler(inputCol="_raw_features", outputCol="_features", withMean=True, withStd=True)
    kmeans = KMeans(
        featuresCol="_features",
        predictionCol="_cluster",
        k=k,
        seed=seed,
        maxIter=max_iter,
        tol=tol,
        initMode="k-means||",
    )
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(cluster_inputs(rfm))
    _warn_unsettled("customer clusters", model.stages[-1].summary.numIter, max_iter)
    centres = model.stages[-1].clusterCenters()
    by_spend = sorted(range(len(centres)), key=lambda i: (float(centres[i][2]), float(centres[i][1]), i))
    relabel = [0] * len(centres)
    for new, old in enumerate(by_spend):
        relabel[old] = new
    return model, relabel


def cluster_centres(model: PipelineModel) -> list[list[float]]:
    """Centres in the standardised feature space, in the model's own numbering."""
    kmeans: KMeansModel = model.stages[-1]
    return [list(map(float, c)) for c in kmeans.clusterCenters()]


def assign_clusters(model: PipelineModel, relabel: Sequence[int], rfm: DataFrame) -> DataFrame:
    """Every buyer with its nearest centre's cluster number and the distance to it."""
    scored = model.transform(cluster_inputs(rfm))
    centres = F.array(*[F.array(*[F.lit(v) for v in c]) for c in cluster_centres(model)])
    label = F.element_at(F.array(*[F.lit(int(r)) for r in relabel]), F.col("_cluster") + 1)
    own = F.element_at(centres, F.col("_cluster") + 1)
    feats = vector_to_array("_features")
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(feats, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return scored.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        label.cast("int").alias("cluster"),
        dist.alias("distance"),
    )


def customer_clusters(clean_lines: DataFrame, k: int = CLUSTER_COUNT, seed: int = SEED) -> DataFrame:
    """Buyers grouped into ``k`` clusters by recency, frequency and spend."""
    rfm = _checkpointed(buyer_rfm(buyer_orders(clean_lines)))
    model, relabel = fit_clusters(rfm, k=k, seed=seed)
    return assign_clusters(model, relabel, rfm)


# ------------------------------------------------------------------ churn


CHURN_NUMERIC = (
    "recency_days",
    "tenure_days",
    "log_orders",
    "log_spend",
    "log_avg_order_value",
    "orders_last_horizon",
)


def churn_rows(
    orders: DataFrame,
    latest: _dt.date,
    horizon_days: int = CHURN_HORIZON_DAYS,
    windows: int = CHURN_TRAINING_WINDOWS,
) -> DataFrame:
    """Per cutoff and buyer: features from orders up to the cutoff, and
    whether the buyer ordered in the ``horizon_days`` after it.

    Cutoffs are ``latest`` and ``windows`` earlier dates, ``horizon_days``
    apart. Window 0 (cutoff ``latest``) has no future in the data and is the
    one scored; the earlier windows carry a ``churned`` label. Each order row
    is repeated once per cutoff it can inform (at most ``windows + 1`` times)
    and all windows are aggregated in one shuffle.
    """
    cutoffs = F.array(
        *[
            F.struct(F.lit(i).alias("window"), F.lit(latest - _dt.timedelta(days=horizon_days * i)).alias("cutoff"))
            for i in range(windows + 1)
        ]
    )
    rows = orders.select("customer_id", "order_day", "order_value", F.explode(cutoffs).alias("_w")).select(
        "customer_id", "order_day", "order_value", "_w.window", "_w.cutoff"
    )
    rows = rows.where(F.col("order_day") <= F.date_add("cutoff", horizon_days))
    past = F.col("order_day") <= F.col("cutoff")
    recent = past & (F.col("order_day") > F.date_sub("cutoff", horizon_days))
    per = rows.groupBy("window", "cutoff", "customer_id").agg(
        F.count(F.when(past, 1)).alias("orders"),
        F.sum(F.when(past, F.col("order_value"))).alias("spend"),
        F.max(F.when(past, F.col("order_day"))).alias("_last"),
        F.min(F.when(past, F.col("order_day"))).alias("_first"),
        F.count(F.when(recent, 1)).cast("long").alias("orders_last_horizon"),
        F.count(F.when(~past, 1)).alias("_future"),
    )
    per = per.where(F.col("orders") > 0)
    return per.select(
        "window",
        "cutoff",
        "customer_id",
        F.datediff("cutoff", "_last").cast("int").alias("recency_days"),
        F.datediff("cutoff", "_first").cast("int").alias("tenure_days"),
        F.col("orders").cast("long").alias("orders"),
        F.coalesce(F.col("spend"), F.lit(0.0)).cast("double").alias("spend"),
        "orders_last_horizon",
        F.when(F.col("window") > 0, (F.col("_future") == 0).cast("double")).alias("churned"),
    )


def churn_inputs(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        F.log1p(F.col("orders").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0)) / F.col("orders")).alias("log_avg_order_value"),
    )


#: Passes after which a regression stops, settled or not.
MAX_PASSES = 1000


def _classifier(categorical: Sequence[str], numeric: Sequence[str], label: str) -> Pipeline:
    """One-hot categoricals (unseen values get their own slot) and numeric
    columns into a regularised logistic regression."""
    indexed = [f"_{c}_idx" for c in categorical]
    encoded = [f"_{c}_vec" for c in categorical]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[*encoded, *numeric], outputCol="_features", handleInvalid="keep"))
    stages.append(
        LogisticRegression(
            featuresCol="_features",
            labelCol=label,
            probabilityCol="_probability",
            rawPredictionCol="_raw",
            predictionCol="_prediction",
            regParam=0.01,
            elasticNetParam=0.0,
            maxIter=MAX_PASSES,
            tol=1e-6,
        )
    )
    return Pipeline(stages=stages)


def _fitted(classifier: Pipeline, training: DataFrame) -> PipelineModel:
    model = classifier.fit(training)
    regression = model.stages[-1]
    _warn_unsettled(f"the regression of {regression.getLabelCol()}", regression.summary.totalIterations, MAX_PASSES)
    return model


def positive_probability() -> Column:
    """The fitted probability of the positive label."""
    return vector_to_array("_probability")[1]


def fit_churn(training: DataFrame) -> PipelineModel:
    """Logistic regression of ``churned`` on the churn features and segment."""
    return _fitted(_classifier(["segment"], CHURN_NUMERIC, "churned"), churn_inputs(training))


def score_churn(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(churn_inputs(rows))
    return scored.select(
        "customer_id",
        "segment",
        "recency_days",
        "tenure_days",
        "orders",
        "spend",
        "orders_last_horizon",
        positive_probability().alias("churn_probability"),
    )


def churn_model(clean_lines: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Every buyer's chance of placing no order in the ``CHURN_HORIZON_DAYS``
    after the latest order day, from a model fitted on the earlier windows."""
    orders = buyer_orders(clean_lines)
    latest = orders.agg(F.max("order_day")).first()[0]
    rows = _checkpointed(with_segment(churn_rows(orders, latest), clean_customers))
    model = fit_churn(rows.where(F.col("window") > 0))
    return score_churn(model, rows.where(F.col("window") == 0))


def _log_loss_term(p: Column, label: Column) -> Column:
    """One row's log loss, with the probability kept inside (1e-15, 1 - 1e-15)."""
    q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1.0 - 1e-15))
    return -(label * F.log(q) + (F.lit(1.0) - label) * F.log(F.lit(1.0) - q))


def churn_model_evaluation(clean_lines: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """How well the churn model ranks buyers it has not seen the outcome of.

    The model is fitted on every labelled window but the latest (window 1)
    and scored on window 1, whose outcome is known. One row: the evaluated
    cutoff, its buyers and churners, the area under the ROC curve (exact: no
    score binning, computed by Spark ML over a distributed sort), the log loss
    of the model, and the log loss of always predicting the training churn
    rate, the bar a useful model must beat.
    """
    orders = buyer_orders(clean_lines)
    latest = orders.agg(F.max("order_day")).first()[0]
    rows = _checkpointed(with_segment(churn_rows(orders, latest), clean_customers))
    model = fit_churn(rows.where(F.col("window") > 1))
    held = _checkpointed(
        model.transform(churn_inputs(rows.where(F.col("window") == 1))).select(
            "cutoff", "churned", F.col("_raw"), positive_probability().alias("p")
        )
    )
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="_raw", labelCol="churned", metricName="areaUnderROC", numBins=0
    ).evaluate(held)
    rate = rows.where(F.col("window") > 1).agg(F.avg("churned")).first()[0]
    return held.groupBy("cutoff").agg(
        F.count(F.lit(1)).cast("long").alias("buyers"),
        F.sum("churned").cast("long").alias("churners"),
        F.avg(_log_loss_term(F.col("p"), F.col("churned"))).alias("log_loss"),
        F.avg(_log_loss_term(F.lit(float(rate)), F.col("churned"))).alias("base_rate_log_loss"),
    ).select(
        F.lit(1).alias("window"),
        "cutoff",
        "buyers",
        "churners",
        F.lit(float(auc)).alias("auc"),
        "log_loss",
        "base_rate_log_loss",
    )


# ------------------------------------------------------------ return risk


RETURN_CATEGORICAL = ("carrier", "shipping_mode", "top_category", "segment")
RETURN_NUMERIC = ("shipping_cost", "log_order_value", "units", "lines", "products")


def return_rows(
    clean_shipments: DataFrame, clean_lines: DataFrame, clean_products: DataFrame, clean_customers: DataFrame
) -> DataFrame:
    """One row per clean shipment with its order's features and a ``returned``
    label: 1 for Returned, 0 for Delivered, NULL while in transit or unknown.
    Shipments whose order has no clean lines get zero order features."""
    orders = with_segment(order_summary(clean_lines, clean_products), clean_customers)
    status = _status("status")
    ships = clean_shipments.select(
        "shipping_id",
        "order_id",
        F.coalesce(F.trim("carrier"), F.lit("unknown")).alias("carrier"),
        F.coalesce(F.trim("shipping_mode"), F.lit("unknown")).alias("shipping_mode"),
        F.greatest(F.coalesce(F.col("shipping_cost"), F.lit(0.0)), F.lit(0.0)).alias("shipping_cost"),
        F.when(status == "returned", 1.0).when(status == "delivered", 0.0).alias("returned"),
    )
    joined = ships.join(orders, "order_id", "left")
    return joined.select(
        "shipping_id",
        "order_id",
        "carrier",
        "shipping_mode",
        "shipping_cost",
        F.coalesce("top_category", F.lit("unknown")).alias("top_category"),
        F.coalesce("segment", F.lit("unknown")).alias("segment"),
        F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
        F.log1p(F.greatest(F.coalesce("order_value", F.lit(0.0)), F.lit(0.0))).alias("log_order_value"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        "returned",
    )


def fit_return_risk(training: DataFrame) -> PipelineModel:
    return _fitted(_classifier(RETURN_CATEGORICAL, RETURN_NUMERIC, "returned"), training)


def return_risk_model(
    clean_shipments: DataFrame, clean_lines: DataFrame, clean_products: DataFrame, clean_customers: DataFrame
) -> DataFrame:
    """Every clean shipment's chance of being returned, from a model fitted on
    the shipments already Delivered or Returned."""
    rows = _checkpointed(return_rows(clean_shipments, clean_lines, clean_products, clean_customers))
    model = fit_return_risk(rows.where(F.col("returned").isNotNull()))
    scored = model.transform(rows)
    return scored.select(
        "shipping_id",
        "order_id",
        "carrier",
        "shipping_mode",
        "order_value",
        "returned",
        positive_probability().alias("return_probability"),
    )


# -------------------------------------------------------- payment failure


PAYMENT_CATEGORICAL = ("payment_method", "card_type", "segment", "previous_status")
PAYMENT_NUMERIC = ("log_order_value", "units", "lines", "pay_hour", "pay_weekday", "earlier_payments")


def payment_rows(clean_payments: DataFrame, clean_lines: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """One row per clean payment with its order's features and a ``failed``
    label: 1 for Failed, 0 for Completed, NULL while Pending or unknown. The
    hour and weekday come from the payment time (-1 when it has none).

    ``earlier_payments`` counts the payments made before this one for the same order,
    and ``previous_status`` is the status of the last of them (``none`` for a first
    payment). Later payments are never looked at, as they are unknown when the
    payment is made. Payments without an order stand alone."""
    orders = with_segment(order_summary(clean_lines), clean_customers)
    status = _status("payment_status")
    paid_at = F.try_to_timestamp(F.col("payment_date"), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    day = leading_date("payment_date")
    alone = F.when(F.col("order_id").isNull(), F.col("payment_id"))
    in_order = Window.partitionBy("order_id", alone).orderBy(paid_at.asc_nulls_last(), "payment_id")
    pays = clean_payments.select(
        "payment_id",
        "order_id",
        F.coalesce(F.trim("payment_method"), F.lit("unknown")).alias("payment_method"),
        F.coalesce(F.trim("card_type"), F.lit("none")).alias("card_type"),
        F.coalesce(F.hour(paid_at), F.lit(-1)).cast("double").alias("pay_hour"),
        F.coalesce(F.dayofweek(day), F.lit(-1)).cast("double").alias("pay_weekday"),
        (F.row_number().over(in_order) - 1).cast("double").alias("earlier_payments"),
        F.when(F.row_number().over(in_order) == 1, "none")
        .otherwise(F.coalesce(F.lag(status).over(in_order), F.lit("unknown")))
        .alias("previous_status"),
        F.when(status == "failed", 1.0).when(status == "completed", 0.0).alias("failed"),
    )
    joined = pays.join(orders, "order_id", "left")
    return joined.select(
        "payment_id",
        "order_id",
        "payment_method",
        "card_type",
        F.coalesce("segment", F.lit("unknown")).alias("segment"),
        F.coalesce("order_value", F.lit(0.0)).alias("order_value"),
        F.log1p(F.greatest(F.coalesce("order_value", F.lit(0.0)), F.lit(0.0))).alias("log_order_value"),
        F.coalesce("units", F.lit(0)).cast("double").alias("units"),
        F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
        "pay_hour",
        "pay_weekday",
        "earlier_payments",
        "previous_status",
        "failed",
    )


def fit_payment_failure(training: DataFrame) -> PipelineModel:
    return _fitted(_classifier(PAYMENT_CATEGORICAL, PAYMENT_NUMERIC, "failed"), training)


def payment_failure_model(clean_payments: DataFrame, clean_lines: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Every clean payment's chance of failing, from a model fitted on the
    payments already Completed or Failed."""
    rows = _checkpointed(payment_rows(clean_payments, clean_lines, clean_customers))
    model = fit_payment_failure(rows.where(F.col("failed").isNotNull()))
    scored = model.transform(rows)
    return scored.select(
        "payment_id",
        "order_id",
        "payment_method",
        "card_type",
        "order_value",
        "failed",
        positive_probability().alias("failure_probability"),
    )
