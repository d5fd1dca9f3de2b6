"""Suspicious-activity rules, fan-out and FX lookups against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kassa.operators import asof
from kassa.plans import monitoring
from kassa.sources.tables import Bank


def test_rapid_chunks_do_not_change_flags(spark, sf001):
    ledger = Bank(spark, sf001).ledger
    whole = {r[0] for r in monitoring.rapid_flags(ledger).select("transaction_id").collect()}
    tiny = {r[0] for r in monitoring.rapid_flags(ledger, chunk=97).select("transaction_id").collect()}
    assert whole == tiny and whole


def test_day_bucket_rates_equal_broadcast_rates(spark, sf001):
    bank = Bank(spark, sf001)
    rows = bank.ledger.select("transaction_id", "currency", "created_at")
    a = asof.RateBook(bank.rates).attach(rows, "currency", F.lit("KZT"), "created_at", "r")
    b = asof.RateBook(bank.rates, broadcast_entries=0).attach(rows, "currency", F.lit("KZT"), "created_at", "r")
    assert asof.RateBook(bank.rates).entries > 1000
    assert sorted(a.collect()) == sorted(b.collect())


def test_approx_fanout_accuracy(spark, sf001):
    ledger = Bank(spark, sf001).ledger
    exact = {r[0]: r[1] for r in monitoring.fanout(ledger, min_receivers=-1).select("from_account_id", "receivers").collect()}
    approx = {r[0]: r[1] for r in monitoring.approx_fanout(ledger).select("from_account_id", "receivers_approx").collect()}
    assert exact.keys() == approx.keys()
    close = sum(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)
    assert all(abs(approx[k] - v) <= 0.1 * v for k, v in exact.items() if v <= 100)


def test_approx_daily_senders_within_five_percent(spark, sf001):
    raw = Bank(spark, sf001).raw("bank_transactions")
    got = {r["day"]: (r["senders_approx"], r["n"]) for r in monitoring.approx_daily_senders(raw).collect()}
    rows = raw.filter((F.col("status") == "completed") & F.col("from_account_id").isNotNull())
    exact = {r["day"]: (r["s"], r["n"]) for r in rows.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count_distinct("from_account_id").alias("s"), F.count(F.lit(1)).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, (s, n) in exact.items():
        assert got[day][1] == n
        assert abs(got[day][0] - s) <= 0.05 * s
