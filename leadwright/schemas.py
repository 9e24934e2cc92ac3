"""Declared schemas of the input tables and of the lead row.

Inputs are always read with these schemas so a file whose columns or types
drift fails the job instead of silently producing NULLs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from .config import CAPABILITY_PREFIXES


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USAGE = _schema(
    ("consumption_id", StringType()),
    ("workspace_id", StringType()),
    ("account_id", StringType()),
    ("capability", StringType()),
    ("micro_credits", LongType()),
    ("created_at", TimestampNTZType()),
    ("loaded_at", TimestampNTZType()),
)

WORKSPACES = _schema(
    ("workspace_id", StringType()),
    ("workspace_name", StringType()),
    ("plan", StringType()),
    ("workspace_created_at", TimestampNTZType()),
    ("billable_accounts", LongType()),
    ("is_internal_workspace", BooleanType()),
)

ACCOUNTS = _schema(
    ("account_id", StringType()),
    ("email", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("phone", StringType()),
    ("domain", StringType()),
    ("is_internal_account", BooleanType()),
)

CRM_LEADS = _schema(
    ("lead_id", StringType()),
    ("email", StringType()),
    ("created_at", TimestampNTZType()),
)

CRM_CONTACTS = _schema(
    ("contact_id", StringType()),
    ("email", StringType()),
    ("created_at", TimestampNTZType()),
)

SENT_LEDGER = _schema(
    ("account_id", StringType()),
    ("workspace_id", StringType()),
    ("email", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("domain", StringType()),
    ("total_credits", DoubleType()),
    ("crm_lead_id", StringType()),
    ("crm_contact_id", StringType()),
    ("sent_at", TimestampNTZType()),
)

# Table name -> declared schema, for every input the jobs read.
TABLE_SCHEMAS: dict[str, StructType] = {
    "credit_usage": USAGE,
    "workspaces": WORKSPACES,
    "accounts": ACCOUNTS,
    "crm_leads": CRM_LEADS,
    "crm_contacts": CRM_CONTACTS,
    "sent_ledger": SENT_LEDGER,
}


def pivot_columns(capabilities=CAPABILITY_PREFIXES) -> list[str]:
    cols: list[str] = []
    for _, prefix in capabilities:
        cols += [f"{prefix}_credits", f"{prefix}_actions"]
    return cols


WORKSPACE_OUTPUT = ["workspace_id", "workspace_name", "plan", "workspace_created_at", "billable_accounts"]
CONTACT_OUTPUT = ["email", "first_name", "last_name", "phone", "domain"]

# The 34 columns of a lead row, in delivery order.
LEAD_COLUMNS: list[str] = (
    ["workspace_id", "workspace_name", "account_id", "plan", "workspace_created_at", "billable_accounts"]
    + ["workspace_total_credits", "user_credits", "user_actions"]
    + pivot_columns()
    + CONTACT_OUTPUT
    + ["crm_lead_id", "crm_contact_id"]
)

LEDGER_COLUMNS: list[str] = [f.name for f in SENT_LEDGER.fields]


def _lead_type(column: str) -> str:
    if column == "workspace_created_at":
        return "timestamp_ntz"
    if column == "billable_accounts" or column.endswith("_actions"):
        return "bigint"
    if column.endswith("_credits"):
        return "double"
    return "string"


# DDL of the lead row, for reading staged or delivered leads back.
LEAD_DDL = ", ".join(f"{c} {_lead_type(c)}" for c in LEAD_COLUMNS)
