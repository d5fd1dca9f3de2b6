"""Payment events, the reconciliation, and stored tables that change in part."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from kassa.operators.conversion import convert, from_text
from kassa.plans import events, maintenance
from pyspark.sql import functions as F
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

AUDIT = ("log_id long, table_name string, record_id long, action string, old_values string, new_values string, "
         "changed_by string, changed_at timestamp_ntz, ip_address string")


def money(value):
    """The amount as stored, or ValueError if it is no number that fits."""
    if value is None:
        return None
    if isinstance(value, bool) or isinstance(value, str) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) or isinstance(value, (dict, list)):
        raise ValueError(value)
    amount = Decimal(str(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if abs(amount) >= 10 ** 13:
        raise ValueError(value)
    return amount


def plain_events(rows):
    loaded, quarantined = {}, set()
    for r in rows:
        if r["action"] != "INSERT" or r["table_name"] not in ("transactions", "batch_processing"):
            continue
        try:
            v = json.loads(r["new_values"] or "", parse_float=Decimal)
            assert isinstance(v, dict)
            salary = r["table_name"] == "batch_processing"
            kind = {"salary_payment": "salary", "salary_payment_failed": "salary_failed"}.get(v.get("type")) if salary else (
                "transfer" if v.get("error_code") is None else "transfer_failed")
            if kind:
                names = ("company_account", "employee_iin", "employee_currency") if salary else ("from_account", "to_account", "to_currency")
                payer, payee, received = map(v.get, names)
                loaded[r["log_id"]] = (r["log_id"], kind, r["record_id"], payer, payee, money(v.get("amount")), v.get("currency"),
                                       money(v.get("converted_amount")), received, v.get("error_code"), r["changed_at"])
        except (ValueError, AssertionError):
            quarantined.add(r["log_id"])
    return set(loaded.values()), quarantined


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_events_equal_reading_row_by_row(spark, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    want, _ = plain_events(pq.read_table(os.path.join(root, "audit_log.parquet")).to_pylist())
    got = [tuple(r) for r in events.payment_event_load(spark, root).collect()]
    assert len(got) == len(want) and set(got) == want


def test_values_that_do_not_convert(spark):
    """Made-up images with numbers in every shape; nothing gets lost between table and quarantine."""
    amounts = ['1.005', '-1.005', '"2.50"', '" 2.5"', '"1e3"', '1e3', 'true', 'null', '{}', '99999999999999', '9999999999999.99',
               '9999999999999.995', '""', '"-7"', '"+7"', '"7."', '0']
    images = [f'{{"amount": {a}, "from_account": "A"}}' for a in amounts] + ['{"amount": 1', '[1]', None, '{}', '{"error_code": "X"}']
    t = dt.datetime(2024, 1, 1)
    rows = [(i, "transactions", i, "INSERT", None, image, None, t, None) for i, image in enumerate(images)]
    rows += [(100, "batch_processing", 1, "INSERT", None, '{"type": "batch_summary"}', None, t, None),
             (101, "transactions", 1, "UPDATE", None, '{', None, t, None), rows[0]]
    good, bad = events.payment_events(spark.createDataFrame(rows, AUDIT))
    want, quarantined = plain_events([dict(zip([c.split()[0] for c in AUDIT.split(", ")], r)) for r in rows])
    assert {tuple(r) for r in good.collect()} == want
    bad = {r["log_id"]: r for r in bad.collect()}
    assert set(bad) == quarantined and len(want) + len(quarantined) == len(images)
    assert [tuple(v) for v in bad[3]["failed_values"]] == [("amount", " 2.5")]


def test_text_casts_keep_the_raw_value(spark):
    df = spark.createDataFrame([("1", "2024-02-30"), ("x", None)], "a string, b string")
    got = convert(df, {"n": from_text(F.col("a"), "int"), "d": from_text(F.col("b"), "date")}).collect()
    assert [(r["n"], r["d"], [tuple(v) for v in r["failed_values"]]) for r in got] == [
        (1, None, [("d", "2024-02-30")]), (None, None, [("n", "x")])]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_reconciliation_matches_reference_sql(spark, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    df = events.ledger_audit_reconciliation(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(root), events.LEDGER_AUDIT_RECONCILIATION_SQL, df.columns))


def test_only_the_replaced_day_gets_new_files(spark, sf0001, tmp_path):
    path = str(tmp_path / "ledger")
    maintenance.clustered_copy(spark.read.parquet(f"{sf0001}/bank_transactions.parquet"), path)
    before, day = set(glob.glob(f"{path}/day=*/*.parquet")), dt.date(2024, 3, 1)
    rows = spark.read.parquet(path).filter(F.col("day") == F.lit(day)).drop("day").limit(3)
    maintenance.replace_day(path, day, rows)
    after = set(glob.glob(f"{path}/day=*/*.parquet"))
    assert before ^ after == {f for f in before | after if "day=2024-03-01" in f} and before - after and after - before
    assert spark.read.parquet(path).filter(F.col("day") == F.lit(day)).count() == 3


def test_audit_filters_reach_the_scan(spark, sf0001):
    plan = maintenance.merge_accounts(*[spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("accounts", "audit_log")]).table
    assert "EqualTo(table_name,accounts)" in plan._jdf.queryExecution().executedPlan().toString()
