"""Table-change jobs: reference SQL where it states the result, laws elsewhere."""

from __future__ import annotations

import pytest

from kassa.operators.audit import snapshot_diff
from kassa.plans import maintenance as mt
from kassa.sources.tables import Bank
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

NAMES = ["raise_daily_limits", "reset_zero_limits", "customer_tiers", "account_last_activity",
         "purge_failed_transactions", "delete_orphan_ledger_rows", "replace_transaction_day",
         "active_accounts_extract"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    df = getattr(mt, name)(spark, root)
    sql = getattr(mt, name.upper() + "_SQL")
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(root), sql, df.columns))


def test_audit_search_returns_ten_matches(spark, sf001):
    got = mt.audit_json_search(spark, sf001).collect()
    con = duck(sf001)
    matching = {r[0] for r in con.sql("""SELECT log_id FROM audit_log WHERE TRY_CAST(new_values AS JSON) IS NOT NULL
        AND json_type(TRY_CAST(new_values AS JSON)) = 'OBJECT'
        AND json_type(TRY_CAST(new_values AS JSON), '$.status') = 'VARCHAR'
        AND json_extract_string(TRY_CAST(new_values AS JSON), '$.status') = 'success'""").fetchall()}
    assert len(got) == min(10, len(matching)) and {r["log_id"] for r in got} <= matching


def test_merge_is_idempotent(spark, sf001):
    bank = Bank(spark, sf001)
    once = mt.merge_accounts(bank.accounts, bank.audit).table
    twice = mt.merge_accounts(once, bank.audit).table
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("account_id").distinct().count()


def test_cascade_counts_add_up(spark, odd):
    bank = Bank(spark, odd)
    out = {r["table_name"]: (r["n_deleted"], r["n_remaining"]) for r in mt.customer_delete_cascade(spark, odd).collect()}
    assert out["customers"][0] + out["customers"][1] == bank.raw("customers").count()
    assert out["accounts"][0] + out["accounts"][1] == bank.accounts.count()
    assert out["bank_transactions"][0] + out["bank_transactions"][1] == bank.raw("bank_transactions").count()
    assert out["accounts"][0] > 0


def test_restrict_refuses_when_blocked(spark, sf001):
    rows = mt.customer_delete_restrict(spark, sf001).collect()
    blocked = any(r["blocked"] for r in rows)
    assert all(r["deleted"] == (not blocked) for r in rows)


def test_diff_of_identical_snapshots_is_empty(spark, sf001):
    acc = Bank(spark, sf001).accounts
    assert snapshot_diff(acc, acc, "account_id", "accounts", "t").count() == 0


def test_freeze_only_touches_flagged(spark, sf001):
    rows = mt.freeze_flagged_accounts(spark, sf001).collect()
    assert any(r["changed"] for r in rows)
    assert all(r["is_active"] is False for r in rows if r["changed"])


def test_register_and_backfill_run(spark, odd):
    reg = mt.register_missing_customers(spark, odd)
    assert reg.count() == reg.select("customer_id").distinct().count()
    filled = mt.backfill_customer_status(spark, odd).collect()
    assert all((r["status"] is not None) == r["filled"] for r in filled)


def test_view_checked_outcomes(spark, sf001):
    rows = mt.view_checked_status_changes(spark, sf001).collect()
    assert {r["outcome"] for r in rows} <= {"applied", "rejected", "not_visible"}
    assert all(r["outcome"] != "applied" or r["requested_status"] == "active" for r in rows)
