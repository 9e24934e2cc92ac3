"""Matching accounts to CRM records by email.

The CRM holds several records per person. The match key is the lower-cased
email, not trimmed, and the earliest record wins: NULL creation time sorts
first, and among equal times the smallest record id wins, so the result is
deterministic.

Scale notes: the top-1-per-email is a ``row_number() == 1`` filter, which
Spark plans as a partial ``WindowGroupLimit`` before the shuffle and a final
one after it, so a heavily repeated email sends one row per map task rather
than all its records to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import fold_case


def usable_crm_rows(crm: DataFrame) -> DataFrame:
    """CRM rows with a non-NULL, non-empty email, keyed by lower-cased email."""
    return crm.where(F.col("email").isNotNull() & (F.col("email") != F.lit(""))).withColumn(
        "email_key", fold_case("email")
    )


def earliest_crm_record(crm: DataFrame, id_col: str) -> DataFrame:
    """(email_key, <id_col>, created_at) of the earliest record per email_key."""
    order = Window.partitionBy("email_key").orderBy(
        F.col("created_at").asc_nulls_first(), F.col(id_col).asc_nulls_last()
    )
    return (
        usable_crm_rows(crm)
        .withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") == 1)
        .select("email_key", id_col, "created_at")
    )


def earliest_crm_lead(crm_leads: DataFrame) -> DataFrame:
    return earliest_crm_record(crm_leads, "lead_id")


def earliest_crm_contact(crm_contacts: DataFrame) -> DataFrame:
    return earliest_crm_record(crm_contacts, "contact_id")


def attach_crm_ids(rows: DataFrame, crm_leads: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Add crm_lead_id and crm_contact_id to rows carrying an ``email`` column.

    Both are left joins on the lower-cased email, independent of each other;
    being in the CRM never removes a row. The right sides are unique per key,
    so the joins never multiply rows.
    """
    leads = earliest_crm_lead(crm_leads).select("email_key", F.col("lead_id").alias("crm_lead_id"))
    contacts = earliest_crm_contact(crm_contacts).select(
        "email_key", F.col("contact_id").alias("crm_contact_id")
    )
    keyed = rows.withColumn("email_key", fold_case("email"))
    return keyed.join(leads, "email_key", "left").join(contacts, "email_key", "left").drop("email_key")


def account_crm_match(accounts: DataFrame, crm_leads: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """For each distinct (account_id, email), the earliest matching CRM lead and contact ids."""
    pairs = accounts.select("account_id", "email").distinct()
    return attach_crm_ids(pairs, crm_leads, crm_contacts).select(
        "account_id", "email", "crm_lead_id", "crm_contact_id"
    )


def crm_duplicate_emails(crm_leads: DataFrame, crm_contacts: DataFrame) -> DataFrame:
    """Emails held by more than one record, per CRM table, to review before matching.

    ``tied_first`` is true when two or more records share the earliest
    non-NULL time and no record has a NULL time. Computed as one aggregate per
    key with map-side combining, then a join to the per-key earliest time.
    """

    def per_source(crm: DataFrame, source: str) -> DataFrame:
        rows = usable_crm_rows(crm).select("email_key", "email", "created_at")
        stats = rows.groupBy("email_key").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("email").alias("spellings"),
            F.count_if(F.col("created_at").isNull()).alias("null_times"),
            F.min("created_at").alias("first_time"),
        )
        at_first = (
            rows.join(stats.select("email_key", "first_time"), "email_key")
            .where(F.col("created_at") == F.col("first_time"))
            .groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("at_first"))
        )
        return (
            stats.where(F.col("records") > 1)
            .join(at_first, "email_key", "left")
            .select(
                F.lit(source).alias("source"),
                "email_key",
                "records",
                "spellings",
                "null_times",
                ((F.col("null_times") == 0) & (F.coalesce(F.col("at_first"), F.lit(0)) >= 2)).alias("tied_first"),
            )
        )

    return per_source(crm_leads, "lead").unionByName(per_source(crm_contacts, "contact"))
