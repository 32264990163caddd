"""Customer identity resolution: records of one person linked through shared contacts.

Records are linked when their normalised emails or their phones are equal; groups are
the connected sets. Every record of a contact is linked to the contact's smallest
record only, so a group is never expanded into all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import normalized_key
from shoplens.operators.components import connected_components


def contact_links(customers: DataFrame) -> DataFrame:
    """Distinct (customer_id, contact) pairs; a contact is a normalised email or a phone."""
    email = customers.select("customer_id", F.concat(F.lit("e:"), normalized_key("email")).alias("contact"))
    phone = customers.select("customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("contact"))
    return (email.unionByName(phone)
            .where(F.col("contact").isNotNull() & F.col("customer_id").isNotNull())
            .distinct())


def resolve_identities(customers: DataFrame) -> DataFrame:
    """One row per customer_id: group_id (smallest id in its group) and group_size."""
    contacts = contact_links(customers)
    first = contacts.groupBy("contact").agg(F.min("customer_id").alias("a"))
    labels = connected_components(contacts.join(first, "contact").select("a", F.col("customer_id").alias("b")))
    everyone = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    labelled = (everyone.join(labels.withColumnRenamed("node", "customer_id"), "customer_id", "left")
                .withColumn("label", F.coalesce("label", "customer_id")))
    groups = labelled.groupBy("label").agg(F.min("customer_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return labelled.join(groups, "label").select("customer_id", "group_id", "group_size")
