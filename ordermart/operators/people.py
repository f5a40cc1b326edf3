"""Finding the people behind customer ids.

Somebody who registers twice gets two customer ids, but tends to give the same email, or
the same phone number and last name. Older versions of a customer's record count too, so
an id stays linked after its owner moves to a new address or number.

An email that very many ids share does not pair them with each other: each id is linked
to the smallest id with that email alone, which connects the same people.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.components import connected
from ordermart.session import stage
from ordermart.streaming.customers import apply_changes, change_versions, current_customers, customer_state, start_versions

#: Digits a phone number must have to identify somebody.
PHONE_DIGITS = 7


def _written(text: str) -> Column:
    """Text without case and outer spaces; NULL if nothing is left."""
    plain = F.lower(F.trim(text))
    return F.when(plain != "", plain)


def email_key() -> Column:
    """The email to compare by, NULL if it has no ``@``."""
    return F.when(F.contains("email", F.lit("@")), _written("email"))


def phone_key() -> Column:
    """The digits of a phone number, without an extension and the country code 1; NULL if
    fewer than seven are left."""
    number = F.regexp_replace("phone", r"(?is)ext.*$", "")
    digits = F.regexp_replace(F.regexp_replace(number, "[^0-9]", ""), "^1", "")
    return F.when(F.length(digits) >= PHONE_DIGITS, digits)


def customer_records(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Every record, old or current, of customers who are not deleted now."""
    current = current_customers(apply_changes(customer_state(customers), changes)).select("customer_id")
    columns = ["customer_id", "last_name", "email", "phone", "is_deleted"]
    versions = start_versions(customers).select(*columns).unionByName(change_versions(changes).select(*columns))
    return versions.where("not is_deleted").drop("is_deleted").join(current, "customer_id", "left_semi")


def link_customers(records: DataFrame) -> DataFrame:
    """The person behind each customer id, and how many ids that person has.

    ``records`` has customer_id, last_name, email and phone, any number of rows per id. A
    person is named by their smallest customer id. An id without usable contact data is a
    person of its own.
    """
    keys = [email_key().alias("email"), phone_key().alias("phone"), _written("last_name").alias("name")]
    records = stage(records.select("customer_id", *keys).distinct(), "records")
    by_email = records.select("customer_id", F.col("email").alias("contact"), F.lit("").alias("name"))
    by_phone = records.where("name is not null").select("customer_id", F.col("phone").alias("contact"), "name")
    contacts = by_email.union(by_phone).where("contact is not null").distinct()
    first = contacts.groupBy("contact", "name").agg(F.min("customer_id").alias("first_id"))
    people = connected(contacts.join(first, ["contact", "name"]).select("customer_id", "first_id"))
    ids = records.select("customer_id").distinct().join(people, F.col("customer_id") == F.col("node"), "left")
    ids = stage(ids.select("customer_id", F.coalesce("component", "customer_id").alias("person_id")), "people")
    sizes = ids.groupBy("person_id").agg(F.count("*").alias("ids"))
    return ids.join(sizes, "person_id").select("customer_id", "person_id", "ids")
