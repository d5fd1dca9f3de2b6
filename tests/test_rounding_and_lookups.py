"""Percentages are rounded once, and lookups hand their filters to the Parquet scan."""

from __future__ import annotations

import contextlib
import io
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kassa.functions.money import percent_change, percent_of
from kassa.plans import maintenance, monitoring, reports


def test_growth_is_rounded_once(spark):
    pairs = [(D("4900501.70"), D("8470316.62"), D("-42.14")), (D("1.00"), D("0.00"), D("0.00")), (D("3.00"), None, D("0.00")),
             (D("1.01"), D("200.00"), D("-99.50")), (D("201.01"), D("200.00"), D("0.51"))]
    df = spark.createDataFrame([(i, *p[:2]) for i, p in enumerate(pairs)], "i int, now decimal(25,2), before decimal(25,2)")
    got = df.orderBy("i").select(percent_change(F.col("now"), F.col("before"))).collect()
    assert [r[0] for r in got] == [p[2] for p in pairs]


def test_share_of_a_limit(spark):
    df = spark.range(1).select(percent_of(F.lit(D("1.00")), F.lit(D("3.00"))), percent_of(F.lit(D("-1.00")), F.lit(D("800.00"))))
    assert list(map(float, df.first())) == [33.33, -0.13]


@pytest.mark.parametrize("lookup, column", [
    (reports.customer_by_tin, "tin"), (reports.recent_transfers, "created_at"), (reports.account_daily_total, "from_account_id"),
    (reports.daily_transaction_report, "status"), (monitoring.flag_large_transactions, "amount_kzt"),
    (monitoring.sender_fanout, "to_account_id")])
def test_filters_reach_the_scan(spark, sf0001, lookup, column):
    text = io.StringIO()
    with contextlib.redirect_stdout(text):
        lookup(spark, sf0001).explain("formatted")
    pushed = [line for line in text.getvalue().splitlines() if "PushedFilters" in line]
    assert any(column in line for line in pushed)


def test_audit_search_gives_no_row_twice(spark, sf001):
    found = [r["log_id"] for r in maintenance.audit_json_search(spark, sf001).collect()]
    assert len(found) == len(set(found)) == 10
