"""Operators on small hand-built rows, including nulls, ties and repeated keys."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from kassa.operators import asof, quality, relational
from kassa.session import checkpointed


def test_not_in_three_valued(spark):
    left = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "id long, k long")
    sub = spark.createDataFrame([(10,), (20,)], "k long")
    assert {r["id"] for r in relational.not_in(left, "k", sub, "k").collect()} == {3}
    with_null = spark.createDataFrame([(10,), (None,)], "k long")
    assert relational.not_in(left, "k", with_null, "k").count() == 0
    empty = spark.createDataFrame([], "k long")
    assert relational.not_in(left, "k", empty, "k").count() == 3


def test_greater_than_any(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "id long, s long")
    sub = spark.createDataFrame([(None,), (2,)], "s long")
    assert {r["id"] for r in relational.greater_than_any(df, "s", sub, "s").collect()} == {1}
    assert relational.greater_than_any(df, "s", spark.createDataFrame([], "s long"), "s").count() == 0


def test_rank_within_nulls_first(spark):
    df = spark.createDataFrame([(1, "a", 10), (2, "a", None), (3, "a", 10), (4, None, 5), (5, "a", 7)],
                               "id long, g string, v long")
    got = {r["id"]: r["rk"] for r in relational.rank_within(df, ["g"], "v", "rk", True, True).collect()}
    assert got == {2: 1, 1: 2, 3: 2, 5: 4, 4: 1}


def test_check_rules_unknown_passes(spark):
    df = spark.createDataFrame([(1, None), (2, -1), (3, 4)], "id long, x long")
    out = quality.check_rules(df, [quality.check("x_positive", F.col("x") > 0)])
    assert {r["id"]: r["accepted"] for r in out.collect()} == {1: True, 2: False, 3: True}


def test_rate_in_force_with_expired_newer_version(spark):
    t = dt.datetime
    # made-up rate history: a newer correction that expires, and a gap
    rates = spark.createDataFrame([
        (1, "USD", "KZT", Decimal("450.000000"), t(2024, 1, 1), None),
        (2, "USD", "KZT", Decimal("455.000000"), t(2024, 1, 10), t(2024, 1, 12)),
        (3, "RUB", "KZT", Decimal("5.000000"), t(2024, 1, 1), t(2024, 1, 5)),
    ], "rate_id long, from_currency string, to_currency string, rate decimal(10,6), valid_from timestamp_ntz, "
       "valid_to timestamp_ntz")
    facts = spark.createDataFrame([(1, "USD", t(2024, 1, 11)), (2, "USD", t(2024, 1, 13)), (3, "RUB", t(2024, 1, 6)),
                                   (4, None, t(2024, 1, 6))], "id long, cur string, ts timestamp_ntz")
    for limit in (10_000, 0):
        book = asof.RateBook(rates, broadcast_entries=limit)
        got = {r["id"]: r["r"] for r in book.attach(facts, "cur", F.lit("KZT"), "ts", "r").collect()}
        assert got == {1: Decimal("455.000000"), 2: Decimal("450.000000"), 3: None, 4: None}


def test_stored_steps_are_compressed_columns(spark):
    rows = checkpointed(spark.range(2000).selectExpr("id", "repeat('x', 1000) AS wide"))
    files = [f.removeprefix("file:") for f in rows.inputFiles()]
    assert files and sum(os.path.getsize("/" + f.lstrip("/")) for f in files) < 200_000
    assert rows.agg({"id": "sum"}).first()[0] == 1999 * 1000
