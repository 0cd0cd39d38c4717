"""Entity resolution for guest accounts that belong to the same person."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    regexp_replace,
    translate,
    trim,
)

from nightledger.operators.components import connected_components
from nightledger.operators.joins import splittable_join
from nightledger.sources.tables import Source, read_table


def _normalise_contacts(guests: DataFrame) -> DataFrame:
    """Return ``guest_id, kind, contact`` for each non-empty normalised email and phone number."""
    email = translate(trim("email"), ascii_uppercase, ascii_lowercase)
    phone = regexp_replace("phone", "[^0-9]", "")
    return guests.select(
        "guest_id", posexplode(array(email, phone)).alias("kind", "contact")
    ).filter(col("contact") != "")


def duplicate_guest_groups(
    spark: SparkSession, source: Source, placeholder_above: int = 10
) -> DataFrame:
    """Group guest accounts into connected components by shared emails and phone numbers.

    A contact shared by more than ``placeholder_above`` guests is ignored as a placeholder, such
    as the front desk's number. ``group_id`` is the lowest ``guest_id`` in the group.
    """
    guests = read_table(spark, source, "guests")
    contacts = _normalise_contacts(guests)
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("guest_id").alias("first_holder"), count("*").alias("holders"))
        .filter(col("holders").between(2, placeholder_above))
    )
    edges = splittable_join(contacts, shared_contacts, ["kind", "contact"])
    components = connected_components(edges, "guest_id", "first_holder").toDF(
        "guest_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    members = splittable_join(components, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("guest_id", col("group_id"))
    )
    return guests.join(members, "guest_id", "left").select(
        "guest_id",
        coalesce("group_id", "guest_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
