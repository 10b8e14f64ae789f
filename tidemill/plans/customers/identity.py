"""Identity resolution: group customer ids that share an email address or phone number."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.operators.aggregates import count_by_key
from tidemill.operators.components import connected_components
from tidemill.operators.joins import lookup
from tidemill.plans.customers.extracts import KEY

# Shorter numbers are extensions or typos and cannot identify a customer.
MIN_PHONE_DIGITS = 7


def identity_groups(extracts: DataFrame) -> DataFrame:
    """Return each customer id with its ``group_id`` (the group's lowest id) and ``group_size``.

    Ids that share a contact are linked to the lowest of them rather than pairwise, so the edge
    count stays linear instead of quadratic even when millions share one contact.
    """
    records = extracts.filter(F.col(KEY) != "")
    contacts = _extract_contacts(records)
    id_ranges = contacts.groupBy("contact").agg(
        F.min(KEY).alias("first"), F.max(KEY).alias("last")
    )
    edges = lookup(contacts, id_ranges.filter("first != last"), "contact", "inner")
    components = connected_components(edges.select(KEY, "first")).toDF(KEY, "group_id")

    customers = records.select(KEY).distinct().join(components, KEY, "left")
    grouped = customers.withColumn("group_id", F.coalesce("group_id", KEY))
    with_counts = lookup(
        grouped, count_by_key(components, ["group_id"], "followers"), "group_id"
    )
    return with_counts.select(
        KEY, "group_id", (F.zeroifnull("followers") + 1).alias("group_size")
    )


def _extract_contacts(records: DataFrame) -> DataFrame:
    """Extract and normalize usable emails and phones, prefixed by type to avoid collisions."""
    digits = F.col("digits")
    is_valid_phone = (F.length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]")
    contacts = F.array(
        F.when(F.col("email") != "", F.concat(F.lit("email:"), F.lower("email"))),
        F.when(is_valid_phone, F.concat(F.lit("phone:"), digits)),
    )
    normalized = records.withColumn(
        "digits", F.regexp_replace("phone_number", "[^0-9]+", "")
    )
    return normalized.select(KEY, F.explode(contacts).alias("contact")).dropna(
        subset="contact"
    )
