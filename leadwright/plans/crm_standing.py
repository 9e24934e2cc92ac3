"""How well the CRM knows a lead: the person, another spelling, a colleague, or nobody."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.crm import usable_crm_rows

# Domains that anybody can have a mailbox at; sharing one does not make colleagues.
FREE_MAIL_DOMAINS = ("mail.example", "postbox.example", "inbox.example", "fastmail.example", "webpost.example")


def cleaned_email(email: Column) -> Column:
    """Lower case, without spaces around it and without a ``+`` tag; NULL unless there is a domain."""
    trimmed = F.trim(F.lower(email))
    local, domain = (F.regexp_extract(trimmed, "(?s)^(.*)@([^@]+)$", group) for group in (1, 2))
    return F.when(domain != "", F.concat(F.regexp_replace(local, "(?s)[+].*$", ""), F.lit("@"), domain))


def company_of(cleaned: Column, free_domains: tuple[str, ...] = FREE_MAIL_DOMAINS) -> Column:
    domain = F.substring_index(cleaned, "@", -1)
    return F.when(~domain.isin(*free_domains), domain)


def lead_crm_status(
    leads: DataFrame, crm_leads: DataFrame, crm_contacts: DataFrame, free_domains: tuple[str, ...] = FREE_MAIL_DOMAINS
) -> DataFrame:
    """One row per distinct (account_id, email) of ``leads`` with its standing in the CRM.

    'known' leads have a CRM record with their email, 'respelled' ones a record
    with the same cleaned email, 'company' ones a record with their company's
    domain; the rest are 'new'. ``company_records`` counts records of that
    domain. The CRM is counted per email and domain before it meets the leads,
    so a common domain never multiplies rows.
    """
    people = leads.groupBy("account_id", "email").agg(
        F.bool_or(F.col("crm_lead_id").isNotNull() | F.col("crm_contact_id").isNotNull()).alias("_known")
    )
    people = people.withColumn("_cleaned", cleaned_email(F.col("email")))
    people = people.withColumn("_company", company_of(F.col("_cleaned"), free_domains))
    records = usable_crm_rows(crm_leads).select("email").unionAll(usable_crm_rows(crm_contacts).select("email"))
    per_email = records.groupBy(cleaned_email(F.col("email")).alias("_cleaned")).agg(F.count(F.lit(1)).alias("_records"))
    per_email = per_email.where(F.col("_cleaned").isNotNull())
    per_company = (
        per_email.groupBy(company_of(F.col("_cleaned"), free_domains).alias("_company"))
        .agg(F.sum("_records").alias("_colleagues"))
        .where(F.col("_company").isNotNull())
    )
    colleagues = F.coalesce("_colleagues", F.lit(0))
    status = (
        F.when(F.col("_known"), "known")
        .when(F.col("_records").isNotNull(), "respelled")
        .when(colleagues > 0, "company")
        .otherwise("new")
    )
    return (
        people.join(per_email, "_cleaned", "left")
        .join(per_company, "_company", "left")
        .select("account_id", "email", status.alias("crm_status"), colleagues.alias("company_records"))
    )
