"""Streaming jobs: the same answers as the batch jobs, kept current as rows arrive.

Every job reads a table as a file stream with its declared schema and writes each
micro-batch's output to a folder named by the batch id.  A replayed
micro-batch rewrites the same folder with the same content, so stopping and
restarting from the checkpoint neither loses nor repeats anything.

The daily report, the batch summary, the audit ingest and rapid-transfer detection are exact
whatever the arrival order.  They store the rows they have counted in parts (days, or groups of
senders) that copies of a row share, so a repeat is found by reading the ids of its part alone.
Frequency detection instead drops repeats within an event-time watermark wider than
the three days by which its rows may be late; state older than that is evicted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kassa.functions.timex import clock_hour, event_time
from kassa.plans.maintenance import ingest_audit
from kassa.plans.monitoring import RAPID_SECONDS, completed_sends, owners, rapid_flags
from kassa.plans.payroll import SUMMARY_KEY, batch_summary, summary_rows
from kassa.plans.reports import daily_totals, report_from_totals
from kassa.session import run_dir
from kassa.sources.schemas import ROW_KEYS, SCHEMAS
from kassa.sources.sinks import read_stored, write_table
from kassa.sources.tables import Bank

LATENESS = "4 days"
SENDER_GROUPS = 64


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read table ``name`` under ``folder``, one file or a folder of them, as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A file stream takes the path of a single file only as a pattern.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def once_in_stream(stream: DataFrame, name: str, column: str) -> DataFrame:
    """Exact repeats dropped; adds ``_et``, the event-time instant the watermark follows."""
    timed = stream.withColumn("_et", event_time(column))
    return timed.withWatermark("_et", LATENESS).dropDuplicatesWithinWatermark([ROW_KEYS[name]])


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _latest_epoch(df: DataFrame) -> DataFrame:
    top = df.agg(F.max("epoch")).scalar()
    return df.filter(F.col("epoch") == top).drop("epoch")


def _epochs_before(spark: SparkSession, path: str, epoch: int, schema: StructType | None = None) -> DataFrame | None:
    """What earlier micro-batches stored under ``path``, or None."""
    try:
        df = read_stored(spark, path, schema)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    df = df.filter(F.col("epoch") < epoch)
    return df if df.limit(1).count() else None


def _day_part(column: str) -> Column:
    return F.coalesce(F.to_date(column).cast("string"), F.lit("none"))


def store_new_rows(batch: DataFrame, path: str, epoch: int, key: str, part: Column) -> tuple[DataFrame, DataFrame]:
    """Store the rows of a micro-batch that no earlier one brought.

    Returns the new rows, and all rows stored so far in the parts they fall into.
    Copies of a row must agree in ``part``, which takes few values.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates([key]).withColumn("part", part)
    schema = StructType([*rows.schema.fields, StructField("epoch", LongType())])
    parts = [row["part"] for row in batch.select(part.alias("part")).distinct().collect()]
    earlier = _epochs_before(spark, path, epoch, schema)
    if earlier is not None:
        rows = rows.join(earlier.filter(F.col("part").isin(parts)).select("part", key), ["part", key], "left_anti")
    # Ranges spread a crowded part over several files and keep the small ones together.
    rows.repartitionByRange("part", key).write.mode("overwrite").partitionBy("part").parquet(f"{path}/epoch={epoch}")
    stored = read_stored(spark, path, schema).filter(F.col("part").isin(parts))
    return (stored.filter(F.col("epoch") == epoch).drop("epoch", "part"),
            stored.filter(F.col("epoch") <= epoch).drop("epoch", "part"))


def add_to_totals(new: DataFrame, path: str, epoch: int, key: list[str], latest: tuple[str, ...] = ()) -> DataFrame:
    """Totals so far: those of the last micro-batch plus ``new``, summed, or the maximum for columns ``latest``."""
    spark = new.sparkSession
    earlier = _epochs_before(spark, path, epoch)
    if earlier is not None:
        merged = _latest_epoch(earlier).unionByName(new).groupBy(*key).agg(
            *[(F.max(c) if c in latest else F.sum(c)).alias(c) for c in new.columns if c not in key])
        new = merged.select(*[F.col(f.name).cast(f.dataType) for f in new.schema.fields])
    write_table(new, f"{path}/epoch={epoch}")
    return spark.read.parquet(f"{path}/epoch={epoch}")


# ------------------------------------------------------------ daily report

def daily_report_stream(ledger: DataFrame, out: str, checkpoint: str) -> None:
    """Keep per-(day, type) totals; rewrite the report after every micro-batch."""
    rows = ledger.filter(F.col("status") == "completed").select(
        "transaction_id", "created_at", "type", "status", "amount_kzt")

    def sink(batch: DataFrame, epoch: int) -> None:
        new, _ = store_new_rows(batch, f"{out}/rows", epoch, "transaction_id", _day_part("created_at"))
        totals = add_to_totals(daily_totals(new), f"{out}/totals", epoch, ["transaction_date", "type"])
        write_table(report_from_totals(totals), f"{out}/report/epoch={epoch}")

    _run(rows.writeStream.foreachBatch(sink), checkpoint)


def stream_daily_report(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_daily_report")
    daily_report_stream(table_stream(spark, root, "bank_transactions"), out, f"{out}/_checkpoint")
    return _latest_epoch(spark.read.parquet(f"{out}/report"))


# -------------------------------------------------- high-frequency senders

def frequency_stream(ledger: DataFrame, out: str, checkpoint: str, max_per_hour: int = 10) -> None:
    """Count completed rows per (sender, clock hour) in state; write hours that exceed the limit."""
    rows = once_in_stream(ledger, "bank_transactions", "created_at").filter(
        (F.col("status") == "completed") & F.col("from_account_id").isNotNull())
    counts = rows.groupBy("from_account_id", F.window("_et", "1 hour").alias("w"),
                          clock_hour("created_at").alias("hour")).count()

    def sink(batch: DataFrame, epoch: int) -> None:
        alerts = batch.filter(F.col("count") > max_per_hour).select(
            "from_account_id", "hour", "count")
        write_table(alerts, f"{out}/alerts/epoch={epoch}")

    _run(counts.writeStream.outputMode("update").foreachBatch(sink), checkpoint)


def stream_suspicious_frequency(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_suspicious_frequency")
    frequency_stream(table_stream(spark, root, "bank_transactions"), out, f"{out}/_checkpoint")
    bank = Bank(spark, root)
    first = spark.read.parquet(f"{out}/alerts").groupBy("from_account_id").agg(F.min("hour").alias("first_hour"))
    return first.join(owners(bank.accounts, bank.customers), "from_account_id").select(
        F.col("from_account_id").alias("account_id"), "account_number", "full_name", "tin", "first_hour")


# ------------------------------------------------------ rapid transfers

def rapid_stream(ledger: DataFrame, out: str, checkpoint: str, seconds: int = RAPID_SECONDS) -> None:
    """Flag a row once any lower id of its sender lies under ``seconds`` before it, whichever arrives first.

    Each micro-batch looks again at the senders it brings rows of; a flag never lapses, so
    those not written before are new.
    """
    rows = completed_sends(ledger).select("transaction_id", "from_account_id", "created_at", "status", "amount_kzt")
    group = F.pmod(F.hash("from_account_id"), F.lit(SENDER_GROUPS))

    def sink(batch: DataFrame, epoch: int) -> None:
        new, stored = store_new_rows(batch, f"{out}/rows", epoch, "transaction_id", group)
        history = stored.join(new.select("from_account_id").distinct(), "from_account_id", "left_semi")
        flags = rapid_flags(history, seconds)
        told = _epochs_before(batch.sparkSession, f"{out}/alerts", epoch)
        if told is not None:
            flags = flags.join(told.select("transaction_id"), "transaction_id", "left_anti")
        write_table(flags, f"{out}/alerts/epoch={epoch}")

    _run(rows.writeStream.foreachBatch(sink), checkpoint)


def stream_rapid_transfers(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_rapid_transfers")
    rapid_stream(table_stream(spark, root, "bank_transactions"), out, f"{out}/_checkpoint")
    bank = Bank(spark, root)
    return spark.read.parquet(f"{out}/alerts").join(owners(bank.accounts, bank.customers), "from_account_id").select(
        "transaction_id", "created_at", "amount_kzt", "account_number", "full_name", "tin")


# -------------------------------------------------------- batch summary

def batch_summary_stream(audit: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the payroll batch summary; rewrite it after every micro-batch."""
    rows = summary_rows(audit).select("log_id", "table_name", "action", "changed_at", "new_values")

    def sink(batch: DataFrame, epoch: int) -> None:
        new, _ = store_new_rows(batch, f"{out}/rows", epoch, "log_id", _day_part("changed_at"))
        add_to_totals(batch_summary(new), f"{out}/summary", epoch, SUMMARY_KEY, latest=("last_processed",))

    _run(rows.writeStream.foreachBatch(sink), checkpoint)


def stream_batch_summary(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_batch_summary")
    batch_summary_stream(table_stream(spark, root, "audit_log"), out, f"{out}/_checkpoint")
    return _latest_epoch(spark.read.parquet(f"{out}/summary"))


# --------------------------------------------------------- audit ingest

def audit_ingest_stream(audit: DataFrame, out: str, checkpoint: str) -> None:
    """Sort arriving audit rows into ``accepted`` and ``quarantine``, each row once however often it arrives."""
    def sink(batch: DataFrame, epoch: int) -> None:
        new, _ = store_new_rows(batch, f"{out}/rows", epoch, "log_id", _day_part("changed_at"))
        accepted, quarantine = ingest_audit(new)
        write_table(accepted, f"{out}/accepted/epoch={epoch}")
        write_table(quarantine, f"{out}/quarantine/epoch={epoch}")

    _run(audit.writeStream.foreachBatch(sink), checkpoint)


def stream_audit_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_audit_ingest")
    audit_ingest_stream(table_stream(spark, root, "audit_log"), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/accepted").drop("epoch")


# ------------------------------------------------------------ transfer run

def transfer_stream(requests: DataFrame, bank: Bank, out: str, checkpoint: str) -> None:
    """Settle and post requests micro-batch by micro-batch.

    Each micro-batch is settled in (requested_at, request_id) order against
    the balances, ledger and used limits left by all earlier micro-batches,
    which are read back from their stored outputs.  Requests already settled
    in an earlier micro-batch are skipped, so a repeated request is settled
    once, and a replayed micro-batch rewrites its own outputs identically.
    """
    from kassa.plans.transfers import audit_rows, enrich, ledger_rows, new_balances, outcome_message, settle_requests
    spark = requests.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        fresh = batch.dropDuplicates(["request_id"])
        done = _epochs_before(spark, f"{out}/outcomes", epoch)
        if done is not None:
            fresh = fresh.join(done.select("request_id"), "request_id", "left_anti")
        posted = _epochs_before(spark, f"{out}/ledger_rows", epoch)
        ledger = bank.ledger
        if posted is not None:
            ledger = ledger.unionByName(posted.drop("epoch", "request_id"))
        balances = _epochs_before(spark, f"{out}/balances", epoch)
        accounts = bank.accounts
        if balances is not None:
            last = balances.agg(F.max("epoch")).scalar()
            latest = balances.filter(F.col("epoch") == last).select("account_id", F.col("balance").alias("_b"))
            accounts = accounts.join(latest, "account_id", "left").withColumn(
                "balance", F.col("_b")).drop("_b").select(*bank.accounts.columns)
        settled = settle_requests(enrich(fresh, accounts, bank.customers, bank.rates, ledger))
        rows = ledger_rows(settled, ledger)
        write_table(rows, f"{out}/ledger_rows/epoch={epoch}")
        write_table(new_balances(settled, accounts), f"{out}/balances/epoch={epoch}")
        write_table(audit_rows(settled, rows), f"{out}/audit_rows/epoch={epoch}")
        outcomes = settled.join(rows.select("request_id", "transaction_id"), "request_id", "left").select(
            "request_id", "success", "error_code", outcome_message(settled).alias("message"), "transaction_id")
        write_table(outcomes, f"{out}/outcomes/epoch={epoch}")

    _run(requests.writeStream.foreachBatch(sink), checkpoint)


def stream_transfer_run(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "stream_transfer_run")
    transfer_stream(table_stream(spark, root, "transfer_requests"), Bank(spark, root), out, f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/outcomes").drop("epoch")
