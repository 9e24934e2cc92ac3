"""Small in-memory tables for edge cases. All people, emails and ids are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from leadwright import schemas
from leadwright.config import LeadRules
from leadwright.sources.tables import Tables

AS_OF = datetime(2026, 6, 29, 9, 0, 0)
RULES = LeadRules(as_of=AS_OF)
RECENT = datetime(2026, 4, 1)
IN_WINDOW = AS_OF - timedelta(days=1)


def usage_row(ws, acct, cap, micro, created=IN_WINDOW, loaded=None, cid=None):
    loaded = loaded or created + timedelta(minutes=1)
    return (cid or f"c-{ws}-{acct}-{cap}-{micro}-{created.isoformat()}", ws, acct, cap, micro, created, loaded)


def workspace_row(ws, plan="basic", created=RECENT, internal=False, name=None, seats=3):
    return (ws, name or f"Workspace {ws}", plan, created, seats, internal)


def account_row(acct, email=None, internal=False, phone=None):
    return (acct, email if email is not None else f"{acct}@mail.example", "Ada", "Example", phone, "mail.example", internal)


def make_tables(spark, usage=(), workspaces=(), accounts=(), crm_leads=(), crm_contacts=(), ledger=()) -> Tables:
    def df(rows, schema):
        return spark.createDataFrame(list(rows), schema)

    ledger_rows = [(a, None, None, None, None, None, None, None, None, AS_OF - timedelta(days=30)) for a in ledger]
    return Tables(
        usage=df(usage, schemas.USAGE),
        workspaces=df(workspaces, schemas.WORKSPACES),
        accounts=df(accounts, schemas.ACCOUNTS),
        crm_leads=df(crm_leads, schemas.CRM_LEADS),
        crm_contacts=df(crm_contacts, schemas.CRM_CONTACTS),
        sent_ledger=df(ledger_rows, schemas.SENT_LEDGER),
    )
