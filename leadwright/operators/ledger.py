"""Read-side views of the sent ledger.

The ledger is an append-only record with no key: NULL keys, resends and the
same account under several workspaces all occur. Suppression is by account
and never expires.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import LEDGER_COLUMNS


def sent_account_keys(ledger: DataFrame) -> DataFrame:
    """One row per distinct non-NULL account_id, with its ledger history."""
    return (
        ledger.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("workspace_id").alias("workspaces"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )


def ledger_resends(ledger: DataFrame) -> DataFrame:
    """Accounts recorded more than once: second workspaces versus identical resends."""
    copies = (
        ledger.where(F.col("account_id").isNotNull())
        .groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    return (
        copies.groupBy("account_id")
        .agg(
            F.sum("copies").alias("records"),
            F.count(F.lit(1)).alias("versions"),
            (
                F.count_distinct("workspace_id")
                + F.max(F.col("workspace_id").isNull().cast("int"))
            ).alias("workspaces"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
        .where(F.col("records") >= 2)
        .select(
            "account_id",
            "records",
            F.col("workspaces").cast("bigint").alias("workspaces"),
            (F.col("records") - F.col("versions")).alias("identical_repeats"),
            "first_sent_at",
            "last_sent_at",
        )
    )
