"""Learned scores: features against brute force on built rows, and each model
against held-out rows of the real tables."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.operators import models
from ordermart.schemas import ORDER_LINES

D = dt.date


def _lines(spark, rows):
    return spark.createDataFrame(rows, ORDER_LINES)


# Order lines made up for the test: one buyer under three spellings of its id,
# a line without a buyer, an unparseable date, a NULL discount and an order
# spread over two days.
LINES = [
    ("O1", "CUST-1", "P1", "2024-01-01", 2, 10.0, 0.0, 0.0, None),
    ("O1", "cust-1", "P2", "2024-01-02T10:00:00", 1, 5.0, 0.5, 0.1, None),
    ("O2", " CUST-1", "P1", "2024-03-01", 1, 10.0, None, 0.0, None),
    ("O3", "CUST-2", "P1", "2024-02-01", 3, 1.0, 0.0, 0.0, None),
    ("O4", None, "P1", "2024-02-01", 3, 1.0, 0.0, 0.0, None),
    ("O5", "CUST-2", "P3", "N/A", 1, 1.0, 0.0, 0.0, None),
    ("O6", "CUST-3", "P1", "2024-06-29", 1, 100.0, 0.1, 0.0, None),
]


def _brute_orders():
    """(buyer, order) -> (earliest day, net value) by hand over LINES."""
    out = {}
    for oid, cid, _, date, qty, price, disc, tax, _ in LINES:
        if cid is None or date[:4] == "N/A":
            continue
        day = D.fromisoformat(date[:10])
        # A NULL discount makes the net amount NULL, which counts as zero.
        net = 0.0 if disc is None else qty * price * (1 - disc + tax)
        key = (cid.strip().upper(), oid)
        d0, v0 = out.get(key, (day, 0.0))
        out[key] = (min(d0, day), v0 + net)
    return out


def test_buyer_orders_merge_id_spellings_and_skip_bad_rows(spark):
    got = {
        (r.customer_id, r.order_id): (r.order_day, r.order_value)
        for r in models.buyer_orders(_lines(spark, LINES)).collect()
    }
    want = _brute_orders()
    assert got.keys() == want.keys()
    for k, (day, value) in want.items():
        assert got[k][0] == day
        assert got[k][1] == pytest.approx(value)


def test_buyer_rfm_matches_brute_force(spark):
    orders = _brute_orders()
    latest = max(d for d, _ in orders.values())
    want = {}
    for (cid, _), (day, value) in orders.items():
        last, n, m = want.get(cid, (day, 0, 0.0))
        want[cid] = (max(last, day), n + 1, m + value)
    got = models.buyer_rfm(models.buyer_orders(_lines(spark, LINES))).collect()
    assert len(got) == len(want)
    for r in got:
        last, n, m = want[r.customer_id]
        assert r.recency_days == (latest - last).days
        assert r.frequency == n
        assert r.monetary == pytest.approx(m)


def test_churn_rows_match_brute_force(spark):
    horizon, windows = 30, 3
    orders = _brute_orders()
    latest = max(d for d, _ in orders.values())
    want = {}
    for w in range(windows + 1):
        cutoff = latest - dt.timedelta(days=horizon * w)
        for cid in {c for c, _ in orders}:
            mine = [(d, v) for (c, _), (d, v) in orders.items() if c == cid]
            past = [(d, v) for d, v in mine if d <= cutoff]
            if not past:
                continue
            future = [d for d, _ in mine if cutoff < d <= cutoff + dt.timedelta(days=horizon)]
            want[(w, cid)] = (
                (cutoff - max(d for d, _ in past)).days,
                (cutoff - min(d for d, _ in past)).days,
                len(past),
                sum(v for _, v in past),
                sum(1 for d, _ in past if d > cutoff - dt.timedelta(days=horizon)),
                None if w == 0 else float(not future),
            )
    rows = models.churn_rows(models.buyer_orders(_lines(spark, LINES)), latest, horizon, windows).collect()
    got = {
        (r.window, r.customer_id): (
            r.recency_days,
            r.tenure_days,
            r.orders,
            r.spend,
            r.orders_last_horizon,
            r.churned,
        )
        for r in rows
    }
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][:3] == v[:3]
        assert got[k][3] == pytest.approx(v[3])
        assert got[k][4:] == v[4:]


def test_status_labels_ignore_case_and_spaces(spark):
    # Shipments and payments made up for the test, with dirty statuses.
    ships = spark.createDataFrame(
        [
            ("S1", "O1", "A", "Ground", "XX1", None, None, 1.0, "Returned"),
            ("S2", "O1", "A", "Ground", "XX2", None, None, None, " returned "),
            ("S3", "O2", None, None, "XX3", None, None, -4.0, "DELIVERED"),
            ("S4", "O9", "B", "Overnight", "XX4", None, None, 2.0, "In Transit"),
            ("S5", "O2", "B", "Overnight", "XX5", None, None, 2.0, None),
        ],
        "shipping_id string, order_id string, carrier string, shipping_mode string, tracking_number string, "
        "ship_date string, delivery_date string, shipping_cost double, status string",
    )
    products = spark.createDataFrame(
        [("P1", "n", "Toys ", "s", "b", 1.0, 0.5, 1.0, "x")],
        "product_id string, product_name string, category string, sub_category string, brand string, "
        "unit_price double, cost_price double, weight double, supplier string",
    )
    customers = spark.createDataFrame(
        [("CUST-1", "Enterprise"), ("CUST-1", None)], "customer_id string, segment string"
    )
    rows = {r.shipping_id: r for r in models.return_rows(ships, _lines(spark, LINES), products, customers).collect()}
    assert {k: r.returned for k, r in rows.items()} == {"S1": 1.0, "S2": 1.0, "S3": 0.0, "S4": None, "S5": None}
    assert rows["S3"].carrier == "unknown" and rows["S3"].shipping_cost == 0.0
    assert rows["S4"].order_value == 0.0 and rows["S4"].top_category == "unknown"
    assert rows["S1"].top_category == "toys" and rows["S1"].segment == "enterprise"
    assert rows["S1"].lines == 2.0 and rows["S1"].products == 2.0

    pays = spark.createDataFrame(
        [
            ("Y1", "O1", "Gift Card", None, None, "failed", "2024-01-01T13:05:00", "t"),
            ("Y2", "O1", "Credit Card", "Atlas", "1", "Completed", "2024-01-01", "t"),
            ("Y3", "O3", "Credit Card", "Atlas", "1", "pending", None, "t"),
        ],
        "payment_id string, order_id string, payment_method string, card_type string, card_number string, "
        "payment_status string, payment_date string, transaction_id string",
    )
    rows = {r.payment_id: r for r in models.payment_rows(pays, _lines(spark, LINES), customers).collect()}
    assert {k: r.failed for k, r in rows.items()} == {"Y1": 1.0, "Y2": 0.0, "Y3": None}
    assert rows["Y1"].card_type == "none" and rows["Y1"].pay_hour == 13.0
    assert rows["Y2"].pay_hour == -1.0 and rows["Y2"].pay_weekday == 2.0
    assert rows["Y3"].segment == "unknown" and rows["Y3"].order_value == pytest.approx(3.0)
    assert {k: (r.earlier_payments, r.previous_status) for k, r in rows.items()} == {
        "Y1": (0.0, "none"), "Y2": (1.0, "failed"), "Y3": (0.0, "none")
    }


# ------------------------------------------------------------ real tables


def test_clusters_are_nearest_centres(spark, mid_dir):
    rfm = models.buyer_rfm(models.buyer_orders(jobs.clean_tables(spark, mid_dir)["orders"])).cache()
    model, relabel = models.fit_clusters(rfm)
    out = models.assign_clusters(model, relabel, rfm)
    feats = model.transform(models.cluster_inputs(rfm)).select("customer_id", "_features").collect()
    centres = np.array(models.cluster_centres(model))
    got = {r.customer_id: (r.cluster, r.distance) for r in out.collect()}
    assert len(got) == rfm.count() == len(feats)
    for r in feats:
        d = np.sqrt(((centres - r._features.toArray()) ** 2).sum(axis=1))
        cluster, distance = got[r.customer_id]
        assert relabel[int(np.argmin(d))] == cluster
        assert distance == pytest.approx(d.min(), abs=1e-9)
    spend = out.groupBy("cluster").agg(F.avg("monetary").alias("m")).orderBy("cluster").collect()
    assert [r.cluster for r in spend] == list(range(models.CLUSTER_COUNT))
    again = models.assign_clusters(*models.fit_clusters(rfm), rfm)
    assert {r.customer_id: r.cluster for r in again.collect()} == {k: v[0] for k, v in got.items()}


def _auc(pairs):
    """Area under the ROC curve by counting ordered (positive, negative) pairs."""
    pos = [p for p, y in pairs if y == 1.0]
    neg = [p for p, y in pairs if y == 0.0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def _log_loss(pairs, p_of):
    eps = 1e-12
    return -sum(
        y * math.log(max(p_of(p), eps)) + (1 - y) * math.log(max(1 - p_of(p), eps)) for p, y in pairs
    ) / len(pairs)


def test_churn_model_ranks_the_next_window(spark, mid_dir):
    clean = jobs.clean_tables(spark, mid_dir)
    orders = models.buyer_orders(clean["orders"])
    latest = orders.agg(F.max("order_day")).first()[0]
    rows = models.with_segment(models.churn_rows(orders, latest), clean["customers"]).cache()
    model = models.fit_churn(rows.where(F.col("window") > 1))
    held = model.transform(models.churn_inputs(rows.where(F.col("window") == 1)))
    pairs = [(r.p, r.churned) for r in held.select(models.positive_probability().alias("p"), "churned").collect()]
    assert len({y for _, y in pairs}) == 2
    assert _auc(pairs) > 0.75
    rate = sum(y for _, y in pairs) / len(pairs)
    assert _log_loss(pairs, lambda p: p) < _log_loss(pairs, lambda p: rate)


def test_churn_model_scores_every_buyer_once(spark, small_dir):
    out = jobs.run_churn_model(spark, small_dir)
    rows = out.collect()
    clean = jobs.clean_tables(spark, small_dir)
    buyers = models.buyer_orders(clean["orders"]).select("customer_id").distinct().count()
    assert len(rows) == buyers == len({r.customer_id for r in rows})
    assert all(0.0 < r.churn_probability < 1.0 for r in rows)


@pytest.mark.parametrize(
    "build,fit,key,label",
    [
        (
            lambda c: models.return_rows(c["shipping"], c["orders"], c["products"], c["customers"]),
            models.fit_return_risk,
            "shipping_id",
            "returned",
        ),
        (
            lambda c: models.payment_rows(c["payments"], c["orders"], c["customers"]),
            models.fit_payment_failure,
            "payment_id",
            "failed",
        ),
    ],
    ids=["return_risk", "payment_failure"],
)
def test_classifier_is_no_worse_than_the_base_rate_on_held_out_rows(spark, mid_dir, build, fit, key, label):
    rows = build(jobs.clean_tables(spark, mid_dir)).where(F.col(label).isNotNull()).cache()
    model = fit(rows.where(~models.holdout(key)))
    train_rate = rows.where(~models.holdout(key)).agg(F.avg(label)).first()[0]
    held = model.transform(rows.where(models.holdout(key)))
    pairs = [(r.p, r[label]) for r in held.select(models.positive_probability().alias("p"), label).collect()]
    assert len(pairs) > 100
    assert all(0.0 < p < 1.0 for p, _ in pairs)
    assert _log_loss(pairs, lambda p: p) <= _log_loss(pairs, lambda p: train_rate) * 1.01


def test_repeated_payments_are_told_apart_on_held_out_orders(spark, data_root):
    """Whether a repeated payment fails depends on how the one before it ended."""
    clean = jobs.clean_tables(spark, f"{data_root}/sf0.1")
    rows = models.payment_rows(clean["payments"], clean["orders"], clean["customers"]).where("failed IS NOT NULL").cache()
    model = models.fit_payment_failure(rows.where(~models.holdout("order_id")))
    repeated = rows.where(models.holdout("order_id") & (F.col("earlier_payments") > 0))
    pairs = [(r.p, r.failed) for r in model.transform(repeated).select(models.positive_probability().alias("p"), "failed").collect()]
    rate = sum(y for _, y in pairs) / len(pairs)
    assert len(pairs) > 50
    assert _log_loss(pairs, lambda p: p) < 0.9 * _log_loss(pairs, lambda p: rate)


def test_return_and_payment_models_score_every_row_once(spark, small_dir):
    clean = jobs.clean_tables(spark, small_dir)
    ships = jobs.run_return_risk_model(spark, small_dir).collect()
    assert len(ships) == clean["shipping"].count() == len({r.shipping_id for r in ships})
    pays = jobs.run_payment_failure_model(spark, small_dir).collect()
    assert len(pays) == clean["payments"].count() == len({r.payment_id for r in pays})
    assert all(0.0 < r.failure_probability < 1.0 for r in pays)


def test_churn_model_evaluation_matches_brute_force(spark, mid_dir):
    out = jobs.run_churn_model_evaluation(spark, mid_dir).collect()
    assert len(out) == 1
    row = out[0]
    clean = jobs.clean_tables(spark, mid_dir)
    orders = models.buyer_orders(clean["orders"])
    latest = orders.agg(F.max("order_day")).first()[0]
    rows = models.with_segment(models.churn_rows(orders, latest), clean["customers"]).cache()
    training = rows.where(F.col("window") > 1)
    model = models.fit_churn(training)
    held = model.transform(models.churn_inputs(rows.where(F.col("window") == 1)))
    pairs = [(r.p, r.churned) for r in held.select(models.positive_probability().alias("p"), "churned").collect()]
    rate = training.agg(F.avg("churned")).first()[0]
    assert row.window == 1
    assert row.buyers == len(pairs)
    assert row.churners == sum(int(y) for _, y in pairs)
    assert row.auc == pytest.approx(_auc(pairs), abs=1e-6)
    assert row.log_loss == pytest.approx(_log_loss(pairs, lambda p: p), rel=1e-6)
    assert row.base_rate_log_loss == pytest.approx(_log_loss(pairs, lambda p: rate), rel=1e-6)
    assert row.log_loss < row.base_rate_log_loss
