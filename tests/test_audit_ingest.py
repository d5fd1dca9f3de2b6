"""The audit ingest: a stop after either part, and nothing lost between accepted rows and quarantine."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from kassa.plans import maintenance
from kassa.sources import sinks
from kassa.sources.tables import Bank
from kassa.streaming import jobs
from tests.compare import assert_same_rows, rows_of_spark


def test_stopped_ingest_continues_and_keeps_every_row(spark, odd, tmp_path, monkeypatch):
    accepted, quarantine = maintenance.ingest_audit(Bank(spark, odd).audit)
    real, stops = sinks.mark_done, []

    def stop_once(spark, marker, stage, rows):
        if stage not in stops:
            stops.append(stage)
            raise InterruptedError(stage)
        real(spark, marker, stage, rows)

    monkeypatch.setattr(sinks, "mark_done", stop_once)
    stored = None
    while stored is None:
        try:
            stored = maintenance.store_audit(accepted, quarantine, str(tmp_path))
        except InterruptedError:
            pass
    assert stops == ["quarantine", "accepted"]
    good = [r["log_id"] for r in stored.collect()]
    bad = [r["log_id"] for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()]
    assert bad and sorted(good + bad) == sorted(r["log_id"] for r in Bank(spark, odd).raw("audit_log").select("log_id").distinct().collect())
    assert {tuple(r) for r in stored.collect()} == {tuple(r) for r in accepted.collect()}


def test_streamed_ingest_sorts_every_row_once_across_a_restart(spark, odd, tmp_path):
    """The newest rows come first, some rows come in two files, and the job starts again for the second file."""
    table = pq.read_table(os.path.join(odd, "audit_log.parquet")).sort_by([("changed_at", "descending")])
    half = table.num_rows // 2
    folder, out = tmp_path / "source" / "audit_log.parquet", str(tmp_path / "out")
    folder.mkdir(parents=True)
    for name, part in (("a", table.slice(0, half + 5)), ("b", table.slice(half - 5))):
        pq.write_table(part, folder / f"{name}.parquet")
        jobs.audit_ingest_stream(jobs.table_stream(spark, str(tmp_path / "source"), "audit_log"), out, str(tmp_path / "marks"))
    assert spark.read.parquet(f"{out}/rows").select("epoch").distinct().count() == 2
    for stored, whole in zip(("accepted", "quarantine"), maintenance.ingest_audit(Bank(spark, odd).audit)):
        got = spark.read.parquet(f"{out}/{stored}")
        assert_same_rows(rows_of_spark(got, whole.columns), rows_of_spark(whole))
