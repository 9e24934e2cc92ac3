"""Companies whose people use free workspaces, to approach the company instead of each user."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules
from ..functions.columns import credits
from ..functions.materialize import materialize
from ..operators.eligibility import eligible_accounts, is_free_workspace
from ..operators.usage import trailing_window
from ..sources.tables import Tables
from .crm_standing import FREE_MAIL_DOMAINS, cleaned_email, company_of
from .leads import sent_keys


def company_usage(tables: Tables, rules: LeadRules, free_domains: tuple[str, ...] = FREE_MAIL_DOMAINS) -> DataFrame:
    """One row per company with usage by external people in free workspaces in the trailing window.

    A company is an email domain that not just anybody can have a mailbox at.
    Someone with addresses at several companies counts in each. Usage is summed
    per person and workspace before it meets the companies, so a large company
    adds rows by its people and not by their actions.
    """

    company = company_of(cleaned_email(F.col("email")), free_domains)
    people = (
        eligible_accounts(tables.accounts, rules)
        .select("account_id", company.alias("company"))
        .where(F.col("company").isNotNull())
        .distinct()
    )
    free = tables.workspaces.where(is_free_workspace(rules)).select("workspace_id").distinct()
    used = materialize(
        trailing_window(tables.usage, rules)
        .groupBy("account_id", "workspace_id")
        .agg(F.sum("micro_credits").alias("micro"))
        .join(free, "workspace_id", "left_semi")
        .join(people, "account_id")
    )
    by_person = (
        used.groupBy("company", "account_id")
        .agg(F.sum("micro").alias("micro"))
        .join(sent_keys(tables.sent_ledger).withColumn("_sent", F.lit(True)), "account_id", "left")
        .groupBy("company")
        .agg(
            F.count(F.lit(1)).alias("people"),
            F.sum("micro").alias("micro"),
            F.count("_sent").alias("people_sent"),
        )
    )
    by_workspace = (
        used.select("company", "workspace_id").distinct().groupBy("company").agg(F.count(F.lit(1)).alias("workspaces"))
    )
    records = (
        tables.crm_leads.select("email")
        .unionAll(tables.crm_contacts.select("email"))
        .groupBy(company.alias("company"))
        .agg(F.count(F.lit(1)).alias("crm_records"))
    )
    return (
        by_person.join(by_workspace, "company")
        .join(records, "company", "left")
        .select(
            "company",
            "people",
            "workspaces",
            credits("micro").alias("credits"),
            "people_sent",
            F.coalesce("crm_records", F.lit(0)).cast("bigint").alias("crm_records"),
        )
    )
