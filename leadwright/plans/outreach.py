"""What outreach led to, and whether each recorded send was justified."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import LeadRules, RunSchedule
from ..functions.columns import credits, fold_case, ntz, run_index_after, run_time
from ..functions.materialize import materialize
from ..operators.crm import usable_crm_rows
from ..sources.tables import Tables
from .leads import eligible_users
from .replay import AS_LOADED, positive_run_users

WEEK = timedelta(days=7)


def _first_sends(ledger: DataFrame) -> DataFrame:
    known = ledger.where(F.col("account_id").isNotNull())
    return known.groupBy("account_id").agg(F.min("sent_at").alias("first_sent_at"))


def _usage_around(usage: DataFrame, sends: DataFrame) -> DataFrame:
    """Credits and actions per account in the week before and the week after its first send."""
    after = F.col("created_at") >= F.col("first_sent_at")
    near = (F.col("created_at") >= F.col("first_sent_at") - F.lit(WEEK)) & (F.col("created_at") < F.col("first_sent_at") + F.lit(WEEK))
    rows = usage.select("account_id", "micro_credits", "created_at").join(sends, "account_id").where(near)
    return rows.groupBy("account_id").agg(
        F.sum(F.when(~after, F.col("micro_credits"))).alias("micro_before"),
        F.sum(F.when(after, F.col("micro_credits"))).alias("micro_after"),
        F.count_if(~after).alias("actions_before"),
        F.count_if(after).alias("actions_after"),
    )


def _crm_entry(tables: Tables, sends: DataFrame) -> DataFrame:
    """Per account, whether any of its emails was in the CRM before the first send or only since."""
    records = usable_crm_rows(tables.crm_leads).unionByName(usable_crm_rows(tables.crm_contacts), allowMissingColumns=True)
    emails = records.groupBy("email_key").agg(
        F.min("created_at").alias("entered_at"), F.bool_or(F.col("created_at").isNull()).alias("undated")
    )
    addresses = tables.accounts.select("account_id", fold_case("email").alias("email_key")).distinct()
    before = F.col("undated") | (F.col("entered_at") < F.col("first_sent_at"))
    return (
        addresses.join(sends, "account_id")
        .join(emails, "email_key")
        .groupBy("account_id")
        .agg(F.bool_or(before).alias("known_before"))
    )


def outreach_outcomes(tables: Tables, as_of: datetime) -> DataFrame:
    """One row per account ever sent: usage around its first send, and its way into the CRM.

    The first send belongs to the week after it. Usage in all workspaces counts,
    repeats included. ``week_over`` tells whether the second week had ended at
    ``as_of``. A CRM record without a time counts as known before.
    """
    sends = materialize(_first_sends(tables.sent_ledger))
    joined = sends.join(_usage_around(tables.usage, sends), "account_id", "left").join(
        _crm_entry(tables, sends), "account_id", "left"
    )

    def amount(micro: str):
        return F.coalesce(credits(micro), F.lit(0.0))

    return joined.select(
        "account_id",
        "first_sent_at",
        amount("micro_before").alias("credits_before"),
        amount("micro_after").alias("credits_after"),
        F.coalesce("actions_before", F.lit(0)).alias("actions_before"),
        F.coalesce("actions_after", F.lit(0)).alias("actions_after"),
        (F.col("first_sent_at") + F.lit(WEEK) <= ntz(as_of)).alias("week_over"),
        F.when(F.col("known_before"), "known_before")
        .when(~F.col("known_before"), "added_after")
        .otherwise("none")
        .alias("crm_status"),
    )


def send_audit(tables: Tables, rules: LeadRules, clock: timedelta = timedelta(hours=9)) -> DataFrame:
    """One row per account, workspace and run in the ledger, with what justifies the send.

    A record belongs to the last daily run, at ``clock`` past midnight, up to its
    ``sent_at``. The verdict is 'no_account', 'already_sent' (in an earlier run,
    under any workspace), 'qualified' (a lead of that run, from the usage loaded
    by then) or 'unexplained'. Only runs found in the ledger are evaluated, all in
    one pass over usage. An empty ledger gives no rows.
    """
    spark = tables.sent_ledger.sparkSession
    first, last = tables.sent_ledger.agg(F.min("sent_at"), F.max("sent_at")).first()
    if first is None:
        return spark.createDataFrame([], "account_id string, workspace_id string, run_at timestamp_ntz, records bigint, verdict string")
    start = datetime.combine((first - clock).date(), datetime.min.time()) + clock
    end = datetime.combine((last - clock).date(), datetime.min.time()) + clock
    schedule = RunSchedule(start, end)
    run_k = run_index_after(F.col("sent_at"), schedule.first_run, schedule.clock_offset) - 1
    sends = materialize(
        tables.sent_ledger.groupBy("account_id", "workspace_id", run_k.alias("run_k")).agg(F.count(F.lit(1)).alias("records"))
    )
    runs = sends.select("run_k").distinct()
    users = positive_run_users(tables, rules, schedule, AS_LOADED, runs=runs)
    leads = (
        eligible_users(users, tables.workspaces, tables.accounts, rules)
        .select("workspace_id", "account_id", "run_k")
        .distinct()
        .withColumn("_lead", F.lit(True))
    )
    earliest = sends.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min("run_k").alias("first_k"))
    verdict = (
        F.when(F.col("account_id").isNull(), "no_account")
        .when(F.col("first_k") < F.col("run_k"), "already_sent")
        .when(F.col("_lead"), "qualified")
        .otherwise("unexplained")
    )
    return (
        sends.join(earliest, "account_id", "left")
        .join(leads, ["workspace_id", "account_id", "run_k"], "left")
        .select("account_id", "workspace_id", run_time(F.col("run_k"), schedule.first_run).alias("run_at"), "records", verdict.alias("verdict"))
    )
