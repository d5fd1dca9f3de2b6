"""Streaming jobs reach the batch answers, also when fed in several micro-batches and restarted."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from kassa.plans import monitoring, reports
from kassa.streaming import jobs
from kassa.sources.tables import Bank
from tests.compare import assert_same_rows, rows_of_spark


def _newest_first(root, name, column, parts=4):
    """The table's rows in ``parts`` slices, the latest first, each with the first row of the slice before."""
    table = pq.read_table(os.path.join(root, f"{name}.parquet")).sort_by([(column, "descending")])
    step = -(-table.num_rows // parts)
    return [table.slice(max(i * step - 1, 0), step + 1) for i in range(parts)]


@pytest.mark.parametrize("name,batch", [
    ("stream_daily_report", reports.daily_transaction_report),
    ("stream_suspicious_frequency", monitoring.flag_frequent_senders),
    ("stream_rapid_transfers", monitoring.flag_rapid_transfers),
])
def test_stream_equals_batch(spark, name, batch, sf001):
    got = getattr(jobs, name)(spark, sf001)
    want = batch(spark, sf001)
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want))


@pytest.mark.parametrize("job,name,column,stored,batch", [
    (jobs.daily_report_stream, "bank_transactions", "created_at", "report",
     lambda bank: reports.daily_report(bank.ledger)),
    (jobs.rapid_stream, "bank_transactions", "created_at", "alerts",
     lambda bank: monitoring.rapid_flags(bank.ledger)),
])
def test_newest_rows_first_with_a_restart(spark, sf0001, tmp_path, job, name, column, stored, batch):
    """The table is a folder that grows; the job stops after half of its files and starts again."""
    folder = tmp_path / "source" / f"{name}.parquet"
    folder.mkdir(parents=True)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for i, part in enumerate(_newest_first(sf0001, name, column)):
        pq.write_table(part, folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        if i % 2:
            job(jobs.table_stream(spark, str(tmp_path / "source"), name, max_files=1), out, checkpoint)
    got = spark.read.parquet(f"{out}/{stored}")
    assert got.select("epoch").distinct().count() >= (1 if stored == "alerts" else 4)
    got = got if stored == "alerts" else jobs._latest_epoch(got)
    want = batch(Bank(spark, sf0001))
    assert want.count() > 0
    assert_same_rows(rows_of_spark(got, want.columns), rows_of_spark(want))


def test_streamed_transfers_settle_each_request_once(spark, sf0001):
    rows = jobs.stream_transfer_run(spark, sf0001).collect()
    ids = [r["request_id"] for r in rows]
    assert len(ids) == len(set(ids)) == Bank(spark, sf0001).requests.count()
    assert any(r["success"] for r in rows)
