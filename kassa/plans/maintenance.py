"""Table maintenance jobs: updates, deletes, merges, backfills and stored copies.

Each job computes the changed table as a new DataFrame, writes it to a new
location (never over a path its own plan reads) and returns the touched
rows.  Changes driven by the audit log take, per record, the latest image:
latest ``changed_at``, then largest ``log_id``, picked with an aggregate
rather than a window so that a heavily edited record is combined map-side.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.jsonx import contains_pairs, field, json_kind, parsed, string_field
from kassa.operators import changes as ch
from kassa.operators.audit import snapshot_diff
from kassa.operators.layout import write_for_lookups
from kassa.operators.references import Reference, delete_records
from kassa.operators.relational import case_bands, latest_per_key, not_in
from kassa.plans.common import STANDARD_DAILY_LIMIT, ts_lit
from kassa.plans.monitoring import suspicious
from kassa.session import checkpointed, resumable_dir, run_dir
from kassa.sources.schemas import ACCOUNTS, CUSTOMERS
from kassa.sources.sinks import replace_partitions, run_stage, write_table
from kassa.sources.tables import Bank, read_table


def _out(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)


def audit_images(audit: DataFrame, table: str, action: str | None = None) -> DataFrame:
    """Latest readable ``new_values`` object per record of one audited table, as Variant ``_v``.

    Pass the log with its repeats: they don't change which image is the latest, and the filter on the table
    then reaches the scan.
    """
    rows = audit.filter(F.col("table_name") == table)
    if action:
        rows = rows.filter(F.col("action") == action)
    rows = rows.withColumn("_v", parsed("new_values")).filter(F.coalesce(json_kind(F.col("_v")) == "OBJECT",
                                                                         F.lit(False)))
    return latest_per_key(rows.select("record_id", "changed_at", "log_id", "new_values"), ["record_id"],
                          ["changed_at", "log_id"]).withColumn("_v", parsed("new_values"))


# ---------------------------------------------------------------- audit search

def search_audit(audit: DataFrame, pairs: dict, k: int = 10) -> DataFrame:
    """Any ``k`` audit rows whose new values contain all ``pairs`` (JSON containment)."""
    matches = audit.filter(contains_pairs("new_values", pairs)).select("log_id", "table_name", "record_id", "new_values")
    n = 2 * k
    while True:  # a limit stops the scan early; repeats among the rows it gives may call for more
        some = checkpointed(matches.limit(n))
        found = some.distinct().limit(k)
        if found.count() == k or some.count() < n:
            return found
        n *= 8


def audit_json_search(spark: SparkSession, root: str) -> DataFrame:
    return search_audit(Bank(spark, root).raw("audit_log"), {"status": "success"})


# ---------------------------------------------------------------- audit ingest

def ingest_audit(audit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, quarantine): rows whose JSON images are each null or a readable object."""
    ok_old = F.col("old_values").isNull() | F.coalesce(json_kind(parsed("old_values")) == "OBJECT", F.lit(False))
    ok_new = F.col("new_values").isNull() | F.coalesce(json_kind(parsed("new_values")) == "OBJECT", F.lit(False))
    tagged = audit.withColumn("_ok_old", ok_old).withColumn("_ok_new", ok_new)
    accepted = tagged.filter(F.col("_ok_old") & F.col("_ok_new")).select(
        "log_id", F.lower("table_name").alias("table_key"), "record_id", "action",
        string_field(parsed("new_values"), "type").alias("change_type"), "changed_by", "changed_at")
    reason = F.when(~F.col("_ok_old") & ~F.col("_ok_new"), "old_values and new_values unreadable").when(
        ~F.col("_ok_old"), "old_values unreadable").otherwise("new_values unreadable")
    quarantine = tagged.filter(~(F.col("_ok_old") & F.col("_ok_new"))).withColumn("reason", reason).drop(
        "_ok_old", "_ok_new")
    return accepted, quarantine


def store_audit(accepted: DataFrame, quarantine: DataFrame, out: str) -> DataFrame:
    """Store both parts under ``out``; a stopped run continues with the part that isn't finished."""
    spark = accepted.sparkSession
    run_stage(spark, out, "quarantine", lambda: quarantine)
    by_day = accepted.withColumn("day", F.to_date("changed_at"))
    return run_stage(spark, out, "accepted", lambda: by_day, ["day"], ["log_id"]).drop("day")


def audit_log_ingest(spark: SparkSession, root: str) -> DataFrame:
    accepted, quarantine = ingest_audit(Bank(spark, root).audit)
    return store_audit(accepted, quarantine, resumable_dir(spark, "audit_log_ingest", [read_table(spark, root, "audit_log")]))


# ------------------------------------------------------------ customer deletes

def restrict_delete(customers: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, new customers): refuse the whole delete if any closed customer owns accounts."""
    doomed = customers.filter(F.col("status") == "closed").select("customer_id").distinct()
    counts = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    report = doomed.join(counts, "customer_id", "left").select(
        "customer_id", F.coalesce("n", F.lit(0)).alias("n_accounts")).withColumn("blocked", F.col("n_accounts") > 0)
    refused = report.agg(F.max(F.col("blocked").cast("int"))).scalar()
    deleted = F.coalesce(refused, F.lit(0)) == 0
    report = report.withColumn("deleted", deleted)
    new = customers.filter(~(deleted & F.coalesce(F.col("status") == "closed", F.lit(False))))
    return report, new


def customer_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    report, new = restrict_delete(bank.raw("customers"), bank.accounts)
    write_table(new, f"{_out(spark, 'customer_delete_restrict')}/customers")
    return report


BANK_KEYS = {"customers": ("customer_id",), "accounts": ("account_id",), "bank_transactions": ("transaction_id",)}
BANK_REFERENCES = [
    Reference("accounts", ("customer_id",), "customers", cascade=True),
    Reference("bank_transactions", ("from_account_id",), "accounts", cascade=True),
    Reference("bank_transactions", ("to_account_id",), "accounts", cascade=True),
]


def customer_delete_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Closed customers go with their accounts and those accounts' ledger rows; counts for every table."""
    bank = Bank(spark, root)
    tables = {name: bank.raw(name) for name in BANK_KEYS}
    done = delete_records(tables, BANK_KEYS, BANK_REFERENCES, {"customers": F.col("status") == "closed"})
    out = _out(spark, "customer_delete_cascade")
    counts = []
    for name, left in done.tables.items():
        write_table(left, f"{out}/{name}")
        n_left = spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1))).scalar()
        counts.append(tables[name].agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), (F.col("n") - n_left).alias("n_deleted"), n_left.alias("n_remaining")))
    return reduce(DataFrame.unionByName, counts)


# --------------------------------------------------------- retention of staff

STAFFING_KEYS = {"staff": ("emp_id",), "projects": ("project_id",), "assignments": ("assignment_id",)}
STAFFING_REFERENCES = [
    Reference("assignments", ("project_id",), "projects", cascade=True),
    Reference("assignments", ("emp_id",), "staff"),
    Reference("staff", ("manager_id",), "staff"),
]


def hr_retention_purge(spark: SparkSession, root: str) -> DataFrame:
    """Completed projects go with their assignments, and inactive staff whom nothing that remains still names.

    The three tables are stored without the deleted rows.  One row comes back for each project or
    staff member that was to go and each assignment that went, with how many remaining rows keep it.
    """
    tables = {name: read_table(spark, root, name) for name in STAFFING_KEYS}
    done = delete_records(tables, STAFFING_KEYS, STAFFING_REFERENCES,
                          {"projects": F.col("status") == "completed", "staff": F.col("status") == "Inactive"})
    out = _out(spark, "hr_retention_purge")
    for name, left in done.tables.items():
        write_table(left, f"{out}/{name}")
    return done.records.select("table_name", F.col("key")[0].cast("bigint").alias("record_id"), "outcome", "n_blockers")


# ------------------------------------------------------------- limit updates

def raise_limits(customers: DataFrame, factor: str = "1.10", below: str = STANDARD_DAILY_LIMIT) -> ch.Change:
    where = (F.col("status") == "active") & (F.col("daily_limit_kzt") < F.lit(below).cast("decimal(15,2)"))
    new = F.round(F.col("daily_limit_kzt") * F.lit(factor).cast("decimal(3,2)"), 2)
    return ch.update_where(customers, {"daily_limit_kzt": new}, where)


def raise_daily_limits(spark: SparkSession, root: str) -> DataFrame:
    change = raise_limits(Bank(spark, root).customers)
    write_table(change.table, f"{_out(spark, 'raise_daily_limits')}/customers")
    return change.affected.select("customer_id", F.col("old_daily_limit_kzt").alias("old_limit"),
                                  F.col("daily_limit_kzt").alias("new_limit"))


RAISE_DAILY_LIMITS_SQL = """
SELECT DISTINCT customer_id, daily_limit_kzt AS old_limit, ROUND(daily_limit_kzt * 1.10, 2) AS new_limit
FROM customers WHERE status = 'active' AND daily_limit_kzt < 1000000.00
"""


def reset_zero(customers: DataFrame) -> ch.Change:
    return ch.update_where(customers, {"daily_limit_kzt": F.lit(STANDARD_DAILY_LIMIT).cast("decimal(15,2)")},
                           F.col("daily_limit_kzt") == 0)


def reset_zero_limits(spark: SparkSession, root: str) -> DataFrame:
    change = reset_zero(Bank(spark, root).customers)
    write_table(change.table, f"{_out(spark, 'reset_zero_limits')}/customers")
    return change.affected.select("customer_id", "daily_limit_kzt")


RESET_ZERO_LIMITS_SQL = """
SELECT DISTINCT customer_id, CAST(1000000.00 AS DECIMAL(15,2)) AS daily_limit_kzt FROM customers WHERE daily_limit_kzt = 0
"""

TIER_BANDS = [(lambda v: v >= 3000000, "premium"), (lambda v: v >= 1000000, "standard")]


def customer_tiers(spark: SparkSession, root: str) -> DataFrame:
    return Bank(spark, root).customers.select(
        "customer_id", case_bands(F.col("daily_limit_kzt"), TIER_BANDS, "basic").alias("tier"))


CUSTOMER_TIERS_SQL = """
SELECT DISTINCT customer_id, CASE WHEN daily_limit_kzt >= 3000000 THEN 'premium'
                                  WHEN daily_limit_kzt >= 1000000 THEN 'standard' ELSE 'basic' END AS tier FROM customers
"""


# ------------------------------------------------------- audit-driven changes

def backfill_status(customers: DataFrame, audit: DataFrame) -> DataFrame:
    src = audit.filter(F.col("table_name") == "customers").withColumn("_v", parsed("new_values"))
    src = src.withColumn("_status", string_field(F.col("_v"), "status")).filter(F.col("_status").isNotNull())
    latest = latest_per_key(src.select("record_id", "changed_at", "log_id", "_status"), ["record_id"],
                            ["changed_at", "log_id"]).select(F.col("record_id").alias("customer_id"), "_status")
    missing = customers.filter(F.col("status").isNull()).select("customer_id")
    return missing.join(latest, "customer_id", "left").select(
        "customer_id", F.col("_status").alias("status"), F.col("_status").isNotNull().alias("filled"))


def backfill_customer_status(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    filled = backfill_status(bank.customers, bank.raw("audit_log"))
    new = ch.upsert(bank.customers, bank.customers.drop("status").join(
        filled.filter("filled").select("customer_id", "status"), "customer_id"), "customer_id").table
    write_table(new, f"{_out(spark, 'backfill_customer_status')}/customers")
    return filled


def _image_column(name: str, dtype, default: Column | None = None) -> Column:
    v = F.col("_v")
    present = field(v, name).isNotNull()
    value = F.try_variant_get(v, f"$.{name}", dtype.simpleString())
    if default is None:
        return value.alias(name)
    return F.when(present, value).otherwise(default).alias(name)


def missing_customers(customers: DataFrame, audit: DataFrame) -> DataFrame:
    images = audit_images(audit, "customers", "INSERT")
    known = customers.select(F.col("customer_id").alias("record_id"))
    new = images.join(known, "record_id", "left_anti")
    s = {f.name: f.dataType for f in CUSTOMERS.fields}
    return new.select(
        F.col("record_id").alias("customer_id"), _image_column("tin", s["tin"]),
        _image_column("full_name", s["full_name"]), _image_column("status", s["status"]),
        _image_column("created_at", s["created_at"], F.col("changed_at")),
        _image_column("daily_limit_kzt", s["daily_limit_kzt"], F.lit(STANDARD_DAILY_LIMIT).cast("decimal(15,2)")))


def register_missing_customers(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    rows = missing_customers(bank.customers, bank.raw("audit_log"))
    write_table(ch.insert_rows(bank.raw("customers"), rows).table, f"{_out(spark, 'register_missing_customers')}/customers")
    return rows


def account_images(audit: DataFrame) -> DataFrame:
    images = audit_images(audit, "accounts", "UPDATE")
    cols = [F.col("record_id").alias("account_id")] + [
        F.try_variant_get("_v", f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
        for f in ACCOUNTS.fields if f.name != "account_id"]
    return images.select(*cols)


def merge_accounts(accounts: DataFrame, audit: DataFrame) -> ch.Change:
    return ch.upsert(accounts, account_images(audit), "account_id")


def account_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    out = f"{_out(spark, 'account_changes_merge')}/accounts"
    write_table(merge_accounts(bank.accounts, bank.raw("audit_log")).table, out)
    return spark.read.parquet(out)


def last_activity(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    done = ledger.filter(F.col("status") == "completed")
    refs = done.select("transaction_id", F.col("from_account_id").alias("account_id"), "created_at").unionByName(
        done.select("transaction_id", F.col("to_account_id").alias("account_id"), "created_at")).filter(
        F.col("account_id").isNotNull()).distinct()
    per = refs.groupBy("account_id").agg(F.max("created_at").alias("last_activity"),
                                         F.count_distinct("transaction_id").alias("n_completed"))
    return accounts.join(per, "account_id", "left").withColumn(
        "n_completed", F.coalesce(F.col("n_completed"), F.lit(0)))


def account_last_activity(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    out = f"{_out(spark, 'account_last_activity')}/accounts"
    write_table(last_activity(bank.accounts, bank.movements), out)
    return spark.read.parquet(out).select("account_id", "last_activity", "n_completed")


ACCOUNT_LAST_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed'),
r AS (SELECT transaction_id, from_account_id AS account_id, created_at FROM t
      UNION SELECT transaction_id, to_account_id, created_at FROM t),
p AS (SELECT account_id, MAX(created_at) AS last_activity, COUNT(DISTINCT transaction_id) AS n FROM r GROUP BY 1)
SELECT a.account_id, p.last_activity, COALESCE(p.n, 0) AS n_completed FROM accounts a LEFT JOIN p USING (account_id)
"""


def freeze_accounts(accounts: DataFrame, flagged_numbers: DataFrame) -> DataFrame:
    hits = flagged_numbers.select(F.col("account_number").alias("_n")).distinct().withColumn("_flag", F.lit(True))
    j = accounts.join(hits, accounts["account_number"] == F.col("_n"), "left")
    flag = F.coalesce(F.col("_flag"), F.lit(False))
    return j.select(*[c for c in accounts.columns if c != "is_active"],
                    F.when(flag, F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
                    (flag & F.coalesce(F.col("is_active"), F.lit(True))).alias("changed"))


def freeze_flagged_accounts(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    flagged = suspicious(bank.movements, bank.accounts, bank.customers).select("account_number")
    frozen = freeze_accounts(bank.accounts, flagged)
    write_table(frozen.drop("changed").select(*bank.accounts.columns), f"{_out(spark, 'freeze_flagged_accounts')}/accounts")
    return frozen.select("account_id", "is_active", "changed")


# ------------------------------------------------------------- ledger deletes

PURGE_BEFORE = dt.datetime(2024, 4, 1)


def purge_failed(ledger: DataFrame, before: dt.datetime = PURGE_BEFORE) -> ch.Change:
    return ch.delete_where(ledger, (F.col("status") == "failed") & (F.col("created_at") < ts_lit(before)))


def purge_failed_transactions(spark: SparkSession, root: str) -> DataFrame:
    change = purge_failed(Bank(spark, root).raw("bank_transactions"))
    out = f"{_out(spark, 'purge_failed_transactions')}/bank_transactions"
    write_table(change.table, out)
    return spark.read.parquet(out).select("transaction_id", "status", "created_at")


PURGE_FAILED_TRANSACTIONS_SQL = """
SELECT transaction_id, status, created_at FROM bank_transactions
WHERE NOT COALESCE(status = 'failed' AND created_at < TIMESTAMP '2024-04-01 00:00:00', FALSE)
"""


def delete_orphans(ledger: DataFrame, accounts: DataFrame) -> ch.Change:
    doomed = not_in(ledger, "to_account_id", accounts, "account_id")
    keys = doomed.select("transaction_id").distinct()
    return ch.Change(ledger.join(keys, "transaction_id", "left_anti"), doomed)


def delete_orphan_ledger_rows(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    change = delete_orphans(bank.raw("bank_transactions"), bank.accounts)
    write_table(change.table, f"{_out(spark, 'delete_orphan_ledger_rows')}/bank_transactions")
    return change.affected.groupBy("transaction_id", "to_account_id").agg(F.count(F.lit(1)).alias("copies"))


DELETE_ORPHAN_LEDGER_ROWS_SQL = """
SELECT transaction_id, to_account_id, COUNT(*) AS copies FROM bank_transactions
WHERE to_account_id NOT IN (SELECT account_id FROM accounts) GROUP BY 1, 2
"""

REPLACE_DAY = dt.date(2024, 6, 30)


def replace_day(path: str, day: dt.date, rows: DataFrame) -> None:
    """Swap one day of the ledger stored by ``day`` at ``path`` for ``rows``; the files of other days stay as they are."""
    replace_partitions(checkpointed(rows).withColumn("day", F.lit(day)), path, ["day"])


def replace_transaction_day(spark: SparkSession, root: str) -> DataFrame:
    """The ledger stored by day, after one day was swapped for the same rows without exact repeats."""
    path = f"{_out(spark, 'replace_transaction_day')}/bank_transactions"
    clustered_copy(Bank(spark, root).raw("bank_transactions"), path)
    in_day = spark.read.parquet(path).filter(F.col("day") == F.lit(REPLACE_DAY)).drop("day")
    replace_day(path, REPLACE_DAY, in_day.distinct())
    return spark.read.parquet(path).select("transaction_id", "created_at", "amount_kzt")


REPLACE_TRANSACTION_DAY_SQL = """
SELECT transaction_id, created_at, amount_kzt FROM bank_transactions WHERE CAST(created_at AS DATE) <> DATE '2024-06-30'
UNION ALL
SELECT transaction_id, created_at, amount_kzt FROM (SELECT DISTINCT * FROM bank_transactions
                                                    WHERE CAST(created_at AS DATE) = DATE '2024-06-30')
"""


# ------------------------------------------------------------- stored copies

def clustered_copy(ledger: DataFrame, path: str) -> DataFrame:
    """Ledger partitioned by day and ordered by sender within each day."""
    with_day = ledger.withColumn("day", F.to_date("created_at"))
    write_table(with_day, path, partition_by=["day"], sort_within=["from_account_id", "transaction_id"])
    return ledger.sparkSession.read.parquet(path)


def ledger_clustered_copy(spark: SparkSession, root: str) -> DataFrame:
    return clustered_copy(Bank(spark, root).raw("bank_transactions"),
                          f"{_out(spark, 'ledger_clustered_copy')}/bank_transactions")


LEDGER_LOOKUPS = ["unix_date(to_date(created_at))", "from_account_id", "to_account_id"]


def ledger_lookup_copy(spark: SparkSession, root: str) -> DataFrame:
    """The ledger stored so that a lookup by day, sender or receiver reads few of its files."""
    path = f"{_out(spark, 'ledger_lookup_copy')}/bank_transactions"
    write_for_lookups(Bank(spark, root).raw("bank_transactions"), path, LEDGER_LOOKUPS, hashed=("transaction_id",))
    return spark.read.parquet(path)


def active_accounts_extract(spark: SparkSession, root: str) -> DataFrame:
    out = f"{_out(spark, 'active_accounts_extract')}/accounts"
    write_table(Bank(spark, root).accounts.filter(F.col("is_active") == F.lit(True)), out)
    return spark.read.parquet(out)


ACTIVE_ACCOUNTS_EXTRACT_SQL = "SELECT * FROM accounts WHERE is_active"


# -------------------------------------------------------- view-checked updates

def status_changes_through_view(customers: DataFrame, audit: DataFrame, view_status: str = "active") -> DataFrame:
    """Requested status changes applied through the active-customers view (check option)."""
    images = audit_images(audit, "customers", "UPDATE").select(
        F.col("record_id").alias("customer_id"), string_field(F.col("_v"), "status").alias("requested_status"))
    visible = customers.filter(F.col("status") == view_status).select("customer_id").withColumn("_in", F.lit(True))
    j = images.join(visible, "customer_id", "left")
    outcome = F.when(F.col("_in").isNull(), "not_visible").when(
        F.coalesce(F.col("requested_status") == view_status, F.lit(False)), "applied").otherwise("rejected")
    return j.select("customer_id", "requested_status", outcome.alias("outcome"))


def view_checked_status_changes(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    result = status_changes_through_view(bank.customers, bank.raw("audit_log"))
    applied = result.filter(F.col("outcome") == "applied").select("customer_id", F.col("requested_status").alias("status"))
    new = ch.upsert(bank.customers, bank.customers.drop("status").join(applied, "customer_id"), "customer_id").table
    write_table(new, f"{_out(spark, 'view_checked_status_changes')}/customers")
    return result


def audit_trail(before: DataFrame, after: DataFrame, out: str, actor: str = "audit_job") -> DataFrame:
    """Audit rows for net changes between two account snapshots, appended to a stored audit table."""
    rows = snapshot_diff(before, after, "account_id", "accounts", actor)
    write_table(rows, out, mode="append")
    return rows
