"""End-of-day close: one scheduled entry point for the bank's daily jobs.

Each step works on the tables as the steps before it left them:

1. validate the opening snapshot under the declared rules (quarantine);
2. settle and post the day's transfer requests on the validated tables;
3. run payroll on the balances and ledger left by the transfers;
4. publish the batch summary, the daily report, the customer balance summary
   and the suspicious-activity list, salaries included.

Tables that a step leaves alone are read where they are.  The ledger after a step is
the stored ledger together with the rows the step wrote, so it is never copied.

The result lists each step with the folder it wrote and its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.plans import integrity, monitoring, payroll, reports, transfers
from kassa.session import run_dir
from kassa.sources.sinks import write_table
from kassa.sources.tables import Bank, read_table


def close_day(spark: SparkSession, root: str, out: str) -> DataFrame:
    specs = integrity.bank_load()
    counts = integrity.validated_load(spark, {s.name: read_table(spark, root, s.name) for s in specs}, specs,
                                      f"{out}/validation")
    write_table(counts, f"{out}/validation/counts")
    tables = {s.name: spark.read.parquet(f"{out}/validation/accepted/{s.name}") for s in specs}

    unique = tables.keys()  # validation lets every key in once, and posted rows get new ones
    bank = Bank(spark, root, tables, unique)
    transfers.process_transfers(bank, f"{out}/transfers")
    balances = spark.read.parquet(f"{out}/transfers/balances")
    accounts = bank.accounts.drop("balance").join(balances, "account_id", "left").select(*bank.accounts.columns)
    write_table(accounts, f"{out}/transfers/accounts")
    posted = spark.read.parquet(f"{out}/transfers/ledger_rows").drop("request_id")
    tables = tables | {"accounts": spark.read.parquet(f"{out}/transfers/accounts"),
                       "bank_transactions": tables["bank_transactions"].unionByName(posted)}

    payroll.process_payroll(Bank(spark, root, tables, unique), f"{out}/payroll")
    salaries = spark.read.parquet(f"{out}/payroll/ledger_rows").drop("batch_id", "position")
    closing = Bank(spark, root, tables | {"accounts": spark.read.parquet(f"{out}/payroll/balances"),
                                          "bank_transactions": tables["bank_transactions"].unionByName(salaries)},
                   unique)
    publish = {
        "daily_transaction_report": reports.daily_report(closing.movements),
        "customer_balance_summary": reports.balance_summary(closing.customers, closing.accounts, closing.rates,
                                                            closing.movements),
        "suspicious_activity": monitoring.suspicious(closing.movements, closing.accounts, closing.customers),
    }
    steps = [("validate", f"{out}/validation/counts"), ("transfers", f"{out}/transfers/outcomes"),
             ("payroll", f"{out}/payroll/outcomes"), ("batch_summary", f"{out}/payroll/batch_summary")]
    for name, df in publish.items():
        write_table(df, f"{out}/reports/{name}")
        steps.append((name, f"{out}/reports/{name}"))
    rows = [(step, path, spark.read.parquet(path).count()) for step, path in steps]
    return spark.createDataFrame(rows, "step string, path string, rows long")


def end_of_day_close(spark: SparkSession, root: str) -> DataFrame:
    return close_day(spark, root, run_dir(spark, "end_of_day_close"))
