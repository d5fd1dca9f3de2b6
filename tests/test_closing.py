"""The end-of-day entry point runs every step over the smallest tables."""

from __future__ import annotations

from kassa.plans import closing
from kassa.sources.tables import Bank


def test_close_day_runs_all_steps_and_reports_hold_their_rows(spark, sf0001, tmp_path):
    out = str(tmp_path / "close")
    rows = {r["step"]: r["rows"] for r in closing.close_day(spark, sf0001, out).collect()}
    assert {"validate", "transfers", "payroll", "daily_transaction_report", "suspicious_activity"} <= set(rows)
    assert rows["transfers"] > 0 and rows["daily_transaction_report"] > 0

    read = lambda part: spark.read.parquet(f"{out}/{part}")
    before = read("validation/accepted/bank_transactions").filter("status = 'completed'").count()
    posted, salaries = read("transfers/ledger_rows").count(), read("payroll/ledger_rows").count()
    assert posted and salaries
    report = read("reports/daily_transaction_report")
    assert report.selectExpr("sum(transaction_count)").first()[0] == before + posted + salaries


def test_tables_with_unique_records_are_not_shuffled_to_remove_repeats(spark, sf0001):
    plain = Bank(spark, sf0001)
    names = ("bank_transactions", "customers")
    known = Bank(spark, sf0001, {name: plain.raw(name) for name in names}, unique=names)
    aggregates = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")
    assert (aggregates(plain.movements), aggregates(plain.customers)) == (1, 1)
    assert (aggregates(known.movements), aggregates(known.customers)) == (0, 0)
