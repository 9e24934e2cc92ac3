"""Hand-built edge cases of the lead rules."""

from __future__ import annotations

from datetime import timedelta

from fixtures import AS_OF, RULES, account_row, make_tables, usage_row, workspace_row
from leadwright.operators.usage import trailing_window, workspaces_above_threshold
from leadwright.plans.leads import net_new_leads, qualified_leads, run_summary

BIG = 100_000_000  # 100 credits, enough to qualify a workspace on its own


def leads(spark, **tables):
    return qualified_leads(make_tables(spark, **tables), RULES).collect()


def test_window_start_is_inclusive_and_has_no_end(spark):
    start = AS_OF - timedelta(hours=168)
    t = make_tables(
        spark,
        usage=[
            usage_row("w1", "a1", "edit", 1, created=start),
            usage_row("w1", "a1", "edit", 2, created=start - timedelta(microseconds=1)),
            usage_row("w1", "a1", "edit", 4, created=AS_OF + timedelta(days=1)),
        ],
    )
    kept = sorted(r["micro_credits"] for r in trailing_window(t.usage, RULES).collect())
    assert kept == [1, 4]


def test_threshold_is_strict_on_exact_micro_credits(spark):
    t = make_tables(
        spark,
        usage=[usage_row("w1", "a1", "edit", 60_000_000), usage_row("w2", "a1", "edit", 60_000_001)],
    )
    rows = workspaces_above_threshold(trailing_window(t.usage, RULES), RULES).collect()
    assert [r["workspace_id"] for r in rows] == ["w2"]


def test_colleagues_and_null_accounts_carry_the_workspace(spark):
    rows = leads(
        spark,
        usage=[
            usage_row("w1", "staff", "edit", BIG),
            usage_row("w1", None, "generate", BIG),
            usage_row("w1", "a1", "edit", 1_000_000),
        ],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("staff", internal=True), account_row("a1")],
    )
    assert [(r["account_id"], r["workspace_total_credits"], r["user_credits"]) for r in rows] == [
        ("a1", 201.0, 1.0)
    ]


def test_null_amount_gives_null_credits_but_counts_the_action(spark):
    rows = leads(
        spark,
        usage=[usage_row("w1", "a1", "generate", BIG), usage_row("w1", "a1", "edit", None)],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("a1")],
    )
    assert len(rows) == 1
    assert rows[0]["edit_credits"] is None and rows[0]["edit_actions"] == 1
    assert rows[0]["user_actions"] == 2


def test_unlisted_capabilities_count_in_totals_only(spark):
    rows = leads(
        spark,
        usage=[
            usage_row("w1", "a1", "other", BIG),
            usage_row("w1", "a1", None, 1),
            usage_row("w1", "a1", "Edit", 1),
        ],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("a1")],
    )
    assert len(rows) == 1
    cells = [v for k, v in rows[0].asDict().items() if k.endswith(("_credits", "_actions")) and not k.startswith(("user", "workspace"))]
    assert len(cells) == 18 and all(v is None for v in cells)
    assert rows[0]["user_actions"] == 3


def test_refunds_that_cancel_exactly_are_not_a_lead(spark):
    rows = leads(
        spark,
        usage=[
            usage_row("w1", "other", "edit", BIG),
            usage_row("w1", "a1", "edit", 100_000),
            usage_row("w1", "a1", "generate", 200_000),
            usage_row("w1", "a1", "upscale", -300_000),
        ],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("a1"), account_row("other")],
    )
    assert [r["account_id"] for r in rows] == ["other"]


def test_null_attributes_fail_eligibility(spark):
    usage = [usage_row(w, a, "edit", BIG) for w, a in [("w1", "a1"), ("w2", "a2"), ("w3", "a3"), ("w4", "a4"), ("w5", "a5")]]
    rows = leads(
        spark,
        usage=usage,
        workspaces=[
            workspace_row("w1", internal=None),
            workspace_row("w2", plan=None),
            workspace_row("w3", created=None),
            workspace_row("w4"),
            workspace_row("w5"),
        ],
        accounts=[
            account_row("a1"),
            account_row("a2"),
            account_row("a3"),
            (
                "a4",
                None,
                "Ada",
                "Example",
                None,
                "mail.example",
                False,
            ),
            account_row("a5", internal=None),
        ],
    )
    assert rows == []


def test_plan_folds_case_but_is_not_trimmed(spark):
    rows = leads(
        spark,
        usage=[usage_row(w, "a1", "edit", BIG) for w in ("w1", "w2", "w3", "w4")],
        workspaces=[
            workspace_row("w1", plan="BASIC"),
            workspace_row("w2", plan=" basic"),
            workspace_row("w3", plan="basic_legacy"),
            workspace_row("w4", created=AS_OF.replace(year=2026, month=3, day=22, hour=23, minute=59)),
        ],
        accounts=[account_row("a1")],
    )
    assert [r["workspace_id"] for r in rows] == ["w1"]


def test_empty_email_is_a_lead_without_crm_ids(spark):
    rows = leads(
        spark,
        usage=[usage_row("w1", "a1", "edit", BIG)],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("a1", email="")],
        crm_leads=[("LD1", "", None)],
    )
    assert len(rows) == 1 and rows[0]["crm_lead_id"] is None and rows[0]["crm_contact_id"] is None


def test_blocklist_matches_substrings_not_domains(spark):
    emails = {"a1": "x@inhouse.example.org", "a2": "x+testing@mail.example", "a3": "x@eu.inhouse.example", "a4": "X@INHOUSE-CAM.EXAMPLE"}
    rows = leads(
        spark,
        usage=[usage_row("w1", a, "edit", BIG) for a in emails],
        workspaces=[workspace_row("w1")],
        accounts=[account_row(a, email=e) for a, e in emails.items()],
    )
    assert [r["account_id"] for r in rows] == ["a3"]


def test_crm_earliest_record_wins_with_null_first_and_id_ties(spark):
    t0 = AS_OF - timedelta(days=100)
    rows = leads(
        spark,
        usage=[usage_row("w1", "a1", "edit", BIG), usage_row("w1", "a2", "edit", BIG), usage_row("w1", "a3", "edit", BIG)],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("a1", email="p@mail.example"), account_row("a2", email="q@mail.example"), account_row("a3", email="r@mail.example")],
        crm_leads=[
            ("LD3", "P@Mail.Example", t0),
            ("LD2", "p@mail.example", None),
            ("LD1", "p@MAIL.example", t0 - timedelta(days=1)),
            ("LD9", "q@mail.example", t0),
            ("LD8", "q@mail.example", t0),
            ("LD7", "r@mail.example ", t0),
        ],
    )
    ids = {r["account_id"]: r["crm_lead_id"] for r in rows}
    assert ids == {"a1": "LD2", "a2": "LD8", "a3": None}


def test_repeated_dimension_rows_never_multiply_credits(spark):
    same = leads(
        spark,
        usage=[usage_row("w1", "a1", "edit", BIG)],
        workspaces=[workspace_row("w1"), workspace_row("w1")],
        accounts=[account_row("a1"), account_row("a1")],
    )
    assert len(same) == 1 and same[0]["user_credits"] == 100.0
    differing = leads(
        spark,
        usage=[usage_row("w1", "a1", "edit", BIG)],
        workspaces=[workspace_row("w1")],
        accounts=[account_row("a1", phone="555-0100"), account_row("a1", phone="555-0199")],
    )
    assert len(differing) == 2 and {r["user_credits"] for r in differing} == {100.0}


def test_suppression_is_by_account_everywhere_and_ignores_dirty_keys(spark):
    t = make_tables(
        spark,
        usage=[
            usage_row("w1", "a1", "edit", BIG),
            usage_row("w2", "a1", "edit", BIG),
            usage_row("w1", "a2", "edit", BIG),
            usage_row("w1", "a3", "edit", BIG),
        ],
        workspaces=[workspace_row("w1"), workspace_row("w2")],
        accounts=[account_row("a1"), account_row("a2"), account_row("a3")],
        ledger=["a2", "a2", None],
    )
    new = net_new_leads(t, RULES).collect()
    assert sorted((r["workspace_id"], r["account_id"]) for r in new) == [("w1", "a1"), ("w1", "a3"), ("w2", "a1")]
    summary = run_summary(t, RULES).first()
    assert (summary["sent"], summary["skipped"], summary["total"]) == (3, 1, 4)


def test_no_candidates_gives_zero_summary(spark):
    t = make_tables(spark, workspaces=[workspace_row("w1")], accounts=[account_row("a1")])
    summary = run_summary(t, RULES).first()
    assert (summary["sent"], summary["skipped"], summary["total"]) == (0, 0, 0)


def test_raising_the_threshold_never_adds_a_lead(spark, data_root):
    import os

    from leadwright.sources.tables import load_tables

    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    previous = None
    for threshold in (0.0, 30.0, 60.0, 250.0):
        keys = {(r["workspace_id"], r["account_id"]) for r in qualified_leads(t, RULES.with_threshold(threshold)).collect()}
        if previous is not None:
            assert keys <= previous
        previous = keys


def test_repartitioning_changes_nothing(spark, data_root):
    import os

    from leadwright.sources.tables import Tables, load_tables

    t = load_tables(spark, os.path.join(data_root, "sf0.01"))
    shuffled = Tables(
        usage=t.usage.repartition(13),
        workspaces=t.workspaces.repartition(3),
        accounts=t.accounts.repartition(5),
        crm_leads=t.crm_leads,
        crm_contacts=t.crm_contacts,
        sent_ledger=t.sent_ledger,
    )
    a = sorted(map(tuple, qualified_leads(t, RULES).collect()), key=repr)
    b = sorted(map(tuple, qualified_leads(shuffled, RULES).collect()), key=repr)
    assert a == b
