"""The five dimensions of the order star schema.

Keyed dimensions number their rows 1..N by ascending natural id (code-point
order, NULL first) with ``surrogate_keys``, which never funnels rows through a
single task. The calendar is derived from two scalars (first and last order
day), so its size is bounded by the date span, not by the data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.dates import leading_date
from ordermart.operators.numbering import surrogate_keys

TENURE_NEW_DAYS = 365
TENURE_REGULAR_DAYS = 730


def _as_of_column(as_of: _dt.date | str | None) -> Column:
    if as_of is None:
        return F.current_date()
    return F.lit(as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of))


def tenure_band(signup_day: Column, as_of: _dt.date | str | None = None) -> Column:
    """``New`` under 365 days of tenure (future signups included), ``Regular``
    under 730, otherwise ``Loyal``; a NULL signup day gives ``Loyal``."""
    days = F.datediff(_as_of_column(as_of), signup_day)
    return (
        F.when(days < TENURE_NEW_DAYS, "New")
        .when(days < TENURE_REGULAR_DAYS, "Regular")
        .otherwise("Loyal")
    )


def customer_tenure(customers: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """customer_id, signup day and tenure band of each clean customer."""
    day = leading_date("signup_date")
    return customers.select(
        "customer_id",
        day.alias("signup_date"),
        tenure_band(day, as_of).alias("age_group"),
    )


def dim_customer(customers: DataFrame, as_of: _dt.date | str | None = None) -> DataFrame:
    """Surrogate key, the customer's attributes unchanged, signup day and tenure band."""
    keyed = surrogate_keys(customers, "customer_id", "customer_key")
    day = leading_date("signup_date")
    return keyed.select(
        "customer_key",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "address",
        "city",
        "state",
        "country",
        "segment",
        day.alias("signup_date"),
        tenure_band(day, as_of).alias("age_group"),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Surrogate key and the nine catalogue attributes; a NULL id gets key 1."""
    return surrogate_keys(products, "product_id", "product_key")


def shipping_days(shipments: DataFrame) -> DataFrame:
    """Shipments with ship and delivery days and whole days in transit (NULL
    when either day is unknown, negative when delivery precedes shipping)."""
    ship = leading_date("ship_date")
    delivery = leading_date("delivery_date")
    return shipments.select(
        "shipping_id",
        "order_id",
        "carrier",
        "shipping_mode",
        "tracking_number",
        ship.alias("ship_date"),
        delivery.alias("delivery_date"),
        F.datediff(delivery, ship).cast("int").alias("delivery_days"),
        "shipping_cost",
        "status",
    )


def dim_shipping(shipments: DataFrame) -> DataFrame:
    """Surrogate key followed by the columns of ``shipping_days``."""
    return surrogate_keys(shipping_days(shipments), "shipping_id", "shipping_key")


def dim_payment(payments: DataFrame) -> DataFrame:
    """Surrogate key, the payment's attributes unchanged and the payment day."""
    keyed = surrogate_keys(payments, "payment_id", "payment_key")
    return keyed.select(
        "payment_key",
        "payment_id",
        "order_id",
        "payment_method",
        "card_type",
        "card_number",
        "payment_status",
        leading_date("payment_date").alias("payment_date"),
        "transaction_id",
    )


def order_day_bounds(order_lines: DataFrame) -> DataFrame:
    """One row: first and last valid order day (both NULL when there is none)."""
    day = leading_date("order_date")
    return order_lines.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))


def dim_date(order_lines: DataFrame) -> DataFrame:
    """A gap-free calendar from the first to the last order day, inclusive.

    ``date_key`` counts days from 1 on the first day. Weeks are ISO weeks, days
    of the week run from Sunday = 1 to Saturday = 7, and month and day names are
    full English names. Empty when no line has a valid order day.
    """
    bounds = order_day_bounds(order_lines).where(F.col("first_day").isNotNull())
    days = bounds.select(
        F.posexplode(F.sequence("first_day", "last_day", F.expr("INTERVAL 1 DAY"))).alias("offset", "full_date")
    )
    d = F.col("full_date")
    dow = F.dayofweek(d)
    return days.select(
        (F.col("offset") + 1).cast("long").alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(1, 7).alias("is_weekend"),
    )
