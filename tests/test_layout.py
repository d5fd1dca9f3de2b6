"""Stored layouts: contents stay, and lookups by any of the columns can skip most files."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassa.operators.layout import curve_position, write_for_lookups
from kassa.plans import maintenance
from kassa.sources.tables import read_table


def share_read(path, column, values):
    """The mean share of files whose least and greatest value of ``column`` allow for a value."""
    ranges = []
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        place = meta.schema.names.index(column)
        stats = [meta.row_group(i).column(place).statistics for i in range(meta.num_row_groups)]
        ranges.append((min(s.min for s in stats), max(s.max for s in stats)))
    return sum(low <= v <= high for low, high in ranges for v in values) / len(ranges) / len(values)


@pytest.mark.parametrize("files", [64, 512])
def test_lookups_by_three_columns_skip_files(spark, sf001, tmp_path, files):
    """Cut evenly, three columns let a lookup read one file in the cube root of all; a file may span two cells."""
    ledger = read_table(spark, sf001, "bank_transactions").filter("from_account_id > 1 and to_account_id is not null")
    path = str(tmp_path / "ledger")
    write_for_lookups(ledger, path, maintenance.LEDGER_LOOKUPS, files=files)
    rows = ledger.select("from_account_id", "to_account_id", "created_at").collect()[::500]
    shares = {c: share_read(path, c, [r[c] for r in rows]) for c in ("from_account_id", "to_account_id", "created_at")}
    assert max(shares.values()) <= 2 / round(files ** (1 / 3)), shares
    assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, ledger.collect()))


def test_hashed_columns_get_bloom_filters(spark, tmp_path):
    df = spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("number"))
    sizes = {}
    for hashed in ((), ("number",)):
        path = f"{tmp_path}/{len(hashed)}"
        write_for_lookups(df, path, ["id"], hashed, files=2)
        sizes[hashed] = sum(len(open(f, "rb").read()) for f in glob.glob(f"{path}/*.parquet"))
        assert spark.read.parquet(path).filter(F.col("number") == F.sha2(F.lit("77"), 256)).first()["id"] == 77
    assert sizes[("number",)] > sizes[()] + 10_000


def test_curve_over_nulls_ties_and_nothing(spark):
    df = spark.createDataFrame([(None, 1), (5, 1), (5, None), (9, 1)], "a int, b int")
    places = [r[0] for r in df.select(curve_position(df, ["a", "b"])).collect()]
    assert len(places) == 4 and None not in places and places[0] < places[3]
    assert df.filter("false").select(curve_position(df.filter("false"), ["a"])).count() == 0


def test_ledger_copies_keep_their_contents(spark, odd):
    want = read_table(spark, odd, "bank_transactions")
    for copy in (maintenance.ledger_clustered_copy, maintenance.ledger_lookup_copy):
        got = copy(spark, odd)
        assert got.columns[:len(want.columns)] == want.columns
        assert sorted(map(str, got.select(*want.columns).collect())) == sorted(map(str, want.collect()))
