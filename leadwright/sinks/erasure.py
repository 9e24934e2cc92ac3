"""Erase people's personal data from all contact tables, but keep them from being contacted again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import Tables, table_path

# What the ledger says about a person beyond the account id that suppresses further sends.
PERSONAL_LEDGER_COLUMNS = ("email", "first_name", "last_name", "domain", "crm_lead_id", "crm_contact_id")


def _address(email: str) -> Column:
    return F.trim(F.lower(F.col(email)))


def erased_tables(tables: Tables, account_ids: DataFrame) -> dict[str, DataFrame]:
    """The four contact tables without the data of ``account_ids(account_id)``.

    All account rows of these ids go, and all CRM rows with one of their
    addresses, whatever the letter case or the spaces around it. Ledger rows stay
    with their account id, and lose the personal columns. All other rows stay as
    they are, repeats and NULL keys included; erasing again changes nothing.
    """
    erased = account_ids.select("account_id").where(F.col("account_id").isNotNull()).distinct()
    addresses = (
        tables.accounts.join(erased, "account_id", "left_semi")
        .select(_address("email").alias("_address"))
        .where(F.col("_address") != "")
        .distinct()
    )

    def unknown_to(crm: DataFrame) -> DataFrame:
        return crm.withColumn("_address", _address("email")).join(addresses, "_address", "left_anti").select(*crm.columns)

    ledger = tables.sent_ledger.join(erased.withColumn("_erased", F.lit(True)), "account_id", "left")
    return {
        "accounts": tables.accounts.join(erased, "account_id", "left_anti").select(*tables.accounts.columns),
        "crm_leads": unknown_to(tables.crm_leads),
        "crm_contacts": unknown_to(tables.crm_contacts),
        "sent_ledger": ledger.select(
            *[
                F.when(F.col("_erased").isNull(), F.col(name)).alias(name) if name in PERSONAL_LEDGER_COLUMNS else name
                for name in tables.sent_ledger.columns
            ]
        ),
    }


def erase_contacts(tables: Tables, account_ids: DataFrame, target_dir: str) -> None:
    """Write the four tables without the erased data to ``target_dir``, which must not hold them yet.

    The tables read are left as they are: jobs are pointed at ``target_dir`` once
    all four are written, and whoever owns the earlier files then deletes them.
    """
    for name, rows in erased_tables(tables, account_ids).items():
        rows.write.mode("errorifexists").parquet(table_path(target_dir, name))
