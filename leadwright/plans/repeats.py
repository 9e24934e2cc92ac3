"""Leads that exist or are missing only because usage rows were delivered repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules
from ..functions.columns import credits
from ..schemas import USAGE
from ..sources.tables import Tables
from .leads import eligible_users, lead_users


def latest_usage(usage: DataFrame) -> DataFrame:
    """One row per metered action: the one loaded last, with its NULLs."""
    values = [f.name for f in USAGE.fields if f.name != "consumption_id"]
    latest = usage.groupBy("consumption_id").agg(F.max_by(F.struct(*values), "loaded_at").alias("latest"))
    return latest.select("consumption_id", "latest.*")


def _lead_sums(tables: Tables, usage: DataFrame, rules: LeadRules, suffix: str) -> DataFrame:
    users = eligible_users(lead_users(usage, tables.workspaces, rules), tables.workspaces, tables.accounts, rules)
    return users.select(
        "workspace_id",
        "account_id",
        credits("workspace_micro").alias(f"workspace_credits_{suffix}"),
        credits("user_micro").alias(f"user_credits_{suffix}"),
    ).distinct()


def repeat_usage_leads(tables: Tables, rules: LeadRules) -> DataFrame:
    """Leads with usage as it is against leads with each action counted once.

    The latest row of an action is chosen over the whole table, before the
    window: a correction may move an action out of it. ``change`` is 'lost' for
    a lead that only repeats made, 'gained' for one they hid (a repeated refund)
    and 'kept' otherwise.
    """
    raw = _lead_sums(tables, tables.usage, rules, "raw")
    clean = _lead_sums(tables, latest_usage(tables.usage), rules, "clean")
    change = (
        F.when(F.col("user_credits_clean").isNull(), "lost").when(F.col("user_credits_raw").isNull(), "gained").otherwise("kept")
    )
    return raw.join(clean, ["workspace_id", "account_id"], "full").select(
        "workspace_id",
        "account_id",
        change.alias("change"),
        "workspace_credits_raw",
        "workspace_credits_clean",
        "user_credits_raw",
        "user_credits_clean",
    )
