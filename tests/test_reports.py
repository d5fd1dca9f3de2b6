"""Reports and lookups against reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from kassa.plans import reports
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("daily_transaction_report", reports.daily_transaction_report, reports.DAILY_TRANSACTION_REPORT_SQL),
    ("hourly_transaction_volume", reports.hourly_transaction_volume, reports.HOURLY_TRANSACTION_VOLUME_SQL),
    ("daily_transfer_totals", reports.daily_transfer_totals, reports.DAILY_TRANSFER_TOTALS_SQL),
    ("account_lookup", reports.account_lookup, reports.ACCOUNT_LOOKUP_SQL),
    ("customer_by_tin", reports.customer_by_tin, reports.CUSTOMER_BY_TIN_SQL),
    ("customer_by_email", reports.customer_by_email, reports.CUSTOMER_BY_EMAIL_SQL),
    ("recent_transfers", reports.recent_transfers, reports.RECENT_TRANSFERS_SQL),
    ("account_daily_total", reports.account_daily_total, reports.ACCOUNT_DAILY_TOTAL_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, job, sql, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    df = job(spark, root)
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), sql, df.columns)
    assert_same_rows(got, want)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_balance_summary(spark, which, sf001, odd):
    import json
    root = sf001 if which == "sf0.01" else odd
    df = reports.customer_balance_summary(spark, root)
    cols = [c for c in df.columns if c != "accounts"]
    got = rows_of_spark(df, cols)
    assert_same_rows(got, rows_of_duck(duck(root), reports.CUSTOMER_BALANCE_TOTALS_SQL, cols))
    for r in df.select("accounts", "total_balance_kzt").collect():
        items = json.loads(r["accounts"])
        assert items and abs(sum(float(i["balance_kzt"]) for i in items) - float(r["total_balance_kzt"])) < 1e-6
    lead = reports.balance_leaderboard(spark, root).collect()
    assert [r["position"] for r in lead] == list(range(1, len(lead) + 1)) and len(lead) == 10


@pytest.mark.parametrize("k", [10, 10_000])
def test_leaderboard_equals_the_summary(spark, odd, k):
    """The same rows, totals and ranks as in the summary of all customers, ties and zero balances included."""
    bank = reports.Bank(spark, odd)
    rows = sorted(reports.customer_balance_summary(spark, odd).collect(), key=lambda r: (-r["total_balance_kzt"], r["customer_id"]))[:k]
    want = [(i, r["customer_id"], r["full_name"], r["total_balance_kzt"], r["balance_rank"]) for i, r in enumerate(rows, start=1)]
    assert sorted(map(tuple, reports.leaderboard(bank.customers, bank.accounts, bank.rates, k).collect())) == want
