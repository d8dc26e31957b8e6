"""Accounts that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.graph import component_labels


def unify_accounts(customers: DataFrame) -> DataFrame:
    """Each staged account with the smallest id among the accounts of its person, and their number.

    Accounts with the same email or the same phone number belong together, also through others.
    Phone numbers are compared by their digits, without a leading ``00``. Missing and empty values
    link nothing. Rows without a ``customer_id`` are left out.

    All accounts of an email or a number are linked to the smallest of them, so a value that very
    many accounts share gives one link for each and no pairs.
    """
    digits = F.regexp_replace(F.regexp_replace("phone_number", "[^0-9]", ""), "^00", "")
    contacts = F.array(F.struct(F.lit("email").alias("kind"), F.col("email").alias("value")),
                       F.struct(F.lit("phone").alias("kind"), digits.alias("value")))
    accounts = customers.where(F.col("customer_id").isNotNull())
    shared = accounts.select("customer_id", F.inline(contacts)).where("value != ''").distinct()
    first = shared.groupBy("kind", "value").agg(F.min("customer_id").alias("b"))
    links = shared.join(first, ["kind", "value"]).select(F.col("customer_id").alias("a"), "b")
    alone = accounts.select(F.col("customer_id").alias("a"), F.col("customer_id").alias("b"))
    people = component_labels(links.unionByName(alone)).toDF("customer_id", "person_id")
    sizes = people.groupBy("person_id").agg(F.count("*").alias("accounts"))
    return people.join(sizes, "person_id").select("customer_id", "person_id", "accounts")
