"""Eligibility rules on the workspace and account dimensions.

NULL fails every test: a NULL flag, plan, creation time or email drops the
row. Repeated dimension rows collapse with ``distinct``; rows of one id that
differ are all kept, and each later yields its own lead row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules
from ..functions.columns import contains_any, first_match, fold_case, ntz


def is_free_workspace(rules: LeadRules):
    """Not internal, and plan equal to the free plan after lower-casing (untrimmed)."""
    return (F.col("is_internal_workspace") == F.lit(False)) & (fold_case("plan") == F.lit(rules.plan.lower()))


def workspace_is_eligible(rules: LeadRules):
    """A free workspace created on or after ``created_since``. Evaluates to NULL (fails) on NULLs."""
    return is_free_workspace(rules) & (F.col("workspace_created_at") >= ntz(rules.created_since))


def eligible_workspaces(workspaces: DataFrame, rules: LeadRules) -> DataFrame:
    """Distinct workspace rows that may yield leads."""
    return workspaces.where(workspace_is_eligible(rules)).distinct()


def account_is_external(col_flag: str = "is_internal_account"):
    return F.col(col_flag) == F.lit(False)


def eligible_accounts(accounts: DataFrame, rules: LeadRules) -> DataFrame:
    """Distinct account rows that may receive outreach.

    External, email present, and the lower-cased email contains none of the
    blocked substrings (plain substring match, so a look-alike domain such as
    ``x@inhouse.example.org`` is blocked while ``x@eu.inhouse.example`` is not).
    An empty email passes here; it simply never matches a CRM record.
    """
    email = fold_case("email")
    return accounts.where(
        account_is_external() & F.col("email").isNotNull() & ~contains_any(email, rules.blocked_substrings)
    ).distinct()


def blocked_accounts(accounts: DataFrame, rules: LeadRules) -> DataFrame:
    """External accounts dropped only by the blocklist, with the first matching substring."""
    email = fold_case("email")
    return (
        accounts.where(account_is_external() & F.col("email").isNotNull())
        .select("account_id", "email", first_match(email, rules.blocked_substrings).alias("matched"))
        .where(F.col("matched").isNotNull())
        .distinct()
    )
