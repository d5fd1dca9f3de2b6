"""Payment attempts from the audit log as one typed table, and the ledger checked against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.functions.jsonx import is_object, parsed, string_field, text_field
from kassa.operators.conversion import convert, decimal_from_json
from kassa.session import resumable_dir
from kassa.sources.sinks import run_stage
from kassa.sources.tables import Bank, read_table

BATCH_KINDS = {"salary_payment": "salary", "salary_payment_failed": "salary_failed"}


def payment_events(audit: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from the audit rows of transfers and salaries, each row once.

    A row is quarantined with the reason and the raw values when its JSON is unreadable or an amount is no number that
    fits its column.  Batch rows of other types, such as summaries, are neither.
    """
    rows = audit.filter((F.col("action") == "INSERT") & F.col("table_name").isin("transactions", "batch_processing"))
    v = parsed("new_values")
    batch = F.col("table_name") == "batch_processing"
    batch_kind = F.element_at(F.create_map(*[F.lit(x) for pair in BATCH_KINDS.items() for x in pair]), string_field(v, "type"))
    kind = F.when(batch, batch_kind).when(text_field(v, "error_code").isNotNull(), "transfer_failed").otherwise("transfer")

    def party(transfer: str, salary: str):
        return F.when(batch, text_field(v, salary)).otherwise(text_field(v, transfer))

    typed = convert(rows.dropDuplicates(["log_id"]).withColumn("readable", is_object(v)).withColumn("kind", kind), {
        "amount": decimal_from_json(v, "amount", 15, 2), "converted_amount": decimal_from_json(v, "converted_amount", 15, 2)})
    relevant = typed.filter(~F.col("readable") | F.col("kind").isNotNull())
    good = F.col("readable") & (F.size("failed_values") == 0)
    events = relevant.filter(good).select(
        "log_id", "kind", "record_id", party("from_account", "company_account").alias("payer"),
        party("to_account", "employee_iin").alias("payee"), "amount", text_field(v, "currency").alias("currency"),
        "converted_amount", party("to_currency", "employee_currency").alias("received_currency"),
        text_field(v, "error_code").alias("error_code"), "changed_at")
    reason = F.when(F.col("readable"), F.concat(F.lit("not a fitting number: "), F.array_join("failed_values.column", ", ")))
    return events, relevant.filter(~good).select(
        *audit.columns, F.coalesce(reason, F.lit("new_values is no readable object")).alias("reason"), "failed_values")


def payment_event_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the payment events and their quarantine in stages that a restart finds again."""
    audit = read_table(spark, root, "audit_log")
    events, quarantine = payment_events(audit)
    out = resumable_dir(spark, "payment_event_load", [audit])
    run_stage(spark, out, "quarantine", lambda: quarantine)
    return run_stage(spark, out, "events", lambda: events)


def reconcile(ledger: DataFrame, accounts: DataFrame, events: DataFrame) -> DataFrame:
    """Posted transfers and audited ones that don't match, one finding each.

    Salaries are left out: their audit rows name accounts, not ledger rows.
    """
    completed = (F.col("status") == "completed") & (F.col("type") == "transfer")
    salary = F.coalesce(F.startswith("description", F.lit("SALARY: ")), F.lit(False))
    posted = ledger.filter(completed & ~salary).dropDuplicates(["transaction_id"])
    numbers = accounts.select("account_id", "account_number")
    for side in ("from", "to"):
        posted = posted.join(numbers.select(F.col("account_id").alias(f"{side}_account_id"),
                                            F.col("account_number").alias(f"{side}_number")), f"{side}_account_id", "left")
    posted = posted.select("transaction_id", F.struct("amount", "currency", "from_number", "to_number").alias("posted"))
    audited = events.filter("kind = 'transfer'").groupBy(F.col("record_id").alias("transaction_id")).agg(
        F.count(F.lit(1)).alias("n_audit_rows"), F.first(F.struct("amount", "currency", "payer", "payee")).alias("audited"))
    both = posted.join(audited, "transaction_id", "full")
    same = F.lit(True)
    for a, b in (("amount", "amount"), ("currency", "currency"), ("from_number", "payer"), ("to_number", "payee")):
        same = same & F.col(f"posted.{a}").eqNullSafe(F.col(f"audited.{b}"))
    finding = F.when(F.col("posted").isNull(), "not_posted").when(F.col("audited").isNull(), "not_audited").when(
        F.col("n_audit_rows") > 1, "audited_repeatedly").when(~same, "differs")
    return both.select("transaction_id", finding.alias("finding"), F.coalesce("n_audit_rows", F.lit(0)).alias(
        "n_audit_rows")).filter("finding is not null")


def ledger_audit_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return reconcile(bank.raw("bank_transactions"), bank.accounts, payment_event_load(spark, root))


LEDGER_AUDIT_RECONCILIATION_SQL = """
WITH p AS (SELECT DISTINCT t.transaction_id, t.amount, t.currency, f.account_number AS payer, r.account_number AS payee
           FROM bank_transactions t LEFT JOIN accounts f ON f.account_id = t.from_account_id
           LEFT JOIN accounts r ON r.account_id = t.to_account_id
           WHERE status = 'completed' AND type = 'transfer' AND coalesce(description, '') NOT LIKE 'SALARY: %'),
a AS (SELECT record_id, COUNT(*) AS n, any_value(v ->> 'from_account') AS payer, any_value(v ->> 'to_account') AS payee,
             any_value(v ->> 'currency') AS currency, any_value(CAST(v ->> 'amount' AS DECIMAL(15, 2))) AS amount
      FROM (SELECT DISTINCT log_id, record_id, TRY_CAST(new_values AS JSON) AS v FROM audit_log
            WHERE action = 'INSERT' AND table_name = 'transactions')
      WHERE v IS NOT NULL AND (v ->> 'error_code') IS NULL GROUP BY record_id),
b AS (SELECT coalesce(p.transaction_id, a.record_id) AS transaction_id, coalesce(n, 0) AS n_audit_rows,
             CASE WHEN p.transaction_id IS NULL THEN 'not_posted' WHEN a.record_id IS NULL THEN 'not_audited'
                  WHEN n > 1 THEN 'audited_repeatedly'
                  WHEN p.amount IS DISTINCT FROM a.amount OR p.currency IS DISTINCT FROM a.currency
                    OR p.payer IS DISTINCT FROM a.payer OR p.payee IS DISTINCT FROM a.payee THEN 'differs' END AS finding
      FROM p FULL JOIN a ON p.transaction_id = a.record_id)
SELECT transaction_id, finding, n_audit_rows FROM b WHERE finding IS NOT NULL
"""
