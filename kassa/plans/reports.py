"""Ledger reports: daily and hourly volumes, limit usage and balance summaries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.money import exact_mean, percent_change, percent_of
from kassa.functions.timex import clock_hour
from kassa.operators.asof import RateBook
from kassa.operators.ordering import global_rank
from kassa.plans.common import AS_OF, BASE_CURRENCY, day_range, ts_lit
from kassa.sources.tables import Bank


# ---------------------------------------------------------------- daily report

def daily_totals(ledger: DataFrame) -> DataFrame:
    """Completed count and KZT volume per (day, type); combined map-side before the shuffle."""
    done = ledger.filter(F.col("status") == "completed")
    return done.groupBy(F.to_date("created_at").alias("transaction_date"), "type").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount_kzt").alias("total_volume_kzt"),
    )


def report_from_totals(daily: DataFrame) -> DataFrame:
    """Mean, running totals and growth over per-(day, type) totals.

    The window runs over the small (day, type) table, whose size is bounded
    by the calendar and the handful of types, not by the ledger.
    """
    daily = daily.withColumn("average_amount_kzt",
                             exact_mean(F.col("total_volume_kzt"), F.col("transaction_count"), 6, 25))
    order = Window.orderBy(F.col("transaction_date").asc(), F.col("type").asc_nulls_last())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("total_volume_kzt").over(order)
    return daily.select(
        "transaction_date", "type", F.col("transaction_count").cast("long").alias("transaction_count"),
        F.col("total_volume_kzt").cast("decimal(25,2)").alias("total_volume_kzt"),
        "average_amount_kzt",
        F.sum("transaction_count").over(upto).cast("long").alias("running_total_count"),
        F.sum("total_volume_kzt").over(upto).cast("decimal(25,2)").alias("running_total_volume_kzt"),
        percent_change(F.col("total_volume_kzt"), prev).alias("growth_percent"),
    )


def daily_report(ledger: DataFrame) -> DataFrame:
    """Completed transactions per day and type with running totals and growth."""
    return report_from_totals(daily_totals(ledger))


def daily_transaction_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_report(Bank(spark, root).movements)


DAILY_TRANSACTION_REPORT_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions),
d AS (SELECT CAST(created_at AS DATE) AS transaction_date, type, COUNT(*) AS transaction_count,
             SUM(amount_kzt) AS total_volume_kzt,
             ROUND(SUM(amount_kzt) / COUNT(*), 6) AS average_amount_kzt
      FROM t WHERE status = 'completed' GROUP BY 1, 2)
SELECT transaction_date, type, transaction_count, total_volume_kzt, average_amount_kzt,
       SUM(transaction_count) OVER w AS running_total_count,
       SUM(total_volume_kzt) OVER w AS running_total_volume_kzt,
       CASE WHEN LAG(total_volume_kzt) OVER o IS NULL OR LAG(total_volume_kzt) OVER o = 0 THEN 0
            ELSE ROUND((total_volume_kzt - LAG(total_volume_kzt) OVER o) * 100.0
                       / LAG(total_volume_kzt) OVER o, 2) END AS growth_percent
FROM d
WINDOW o AS (ORDER BY transaction_date, type NULLS LAST),
       w AS (ORDER BY transaction_date, type NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


# --------------------------------------------------------------- hourly volume

def hourly_volume(ledger: DataFrame) -> DataFrame:
    done = ledger.filter(F.col("status") == "completed")
    return done.groupBy(clock_hour("created_at").alias("hour"), "type").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount_kzt").cast("decimal(25,2)").alias("volume_kzt"),
        F.count_distinct("from_account_id").alias("senders"),
    )


def hourly_transaction_volume(spark: SparkSession, root: str) -> DataFrame:
    return hourly_volume(Bank(spark, root).movements)


HOURLY_TRANSACTION_VOLUME_SQL = """
SELECT date_trunc('hour', created_at) AS hour, type, COUNT(*) AS n, SUM(amount_kzt) AS volume_kzt,
       COUNT(DISTINCT from_account_id) AS senders
FROM (SELECT DISTINCT * FROM bank_transactions) WHERE status = 'completed' GROUP BY 1, 2
"""


# --------------------------------------------------------- daily transfer totals

def outgoing_transfers(ledger: DataFrame) -> DataFrame:
    """Ledger rows the daily limit counts: completed transfers with a sender."""
    return ledger.filter((F.col("status") == "completed") & (F.col("type") == "transfer")
                         & F.col("from_account_id").isNotNull())


def transfer_totals(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Outgoing transfer volume per sending account and day, and per customer and day.

    The customer grain re-aggregates the account grain, so only one row per
    (account, day) meets the accounts table in the join.
    """
    per_account = outgoing_transfers(ledger).groupBy(
        F.col("from_account_id").alias("holder_id"), F.to_date("created_at").alias("day")).agg(
        F.sum("amount_kzt").alias("total_kzt"), F.count(F.lit(1)).alias("n_transfers"))
    owners = accounts.select(F.col("account_id").alias("holder_id"), "customer_id").filter(
        F.col("customer_id").isNotNull())
    per_customer = per_account.join(owners, "holder_id").groupBy(
        F.col("customer_id").alias("holder_id"), "day").agg(
        F.sum("total_kzt").alias("total_kzt"), F.sum("n_transfers").alias("n_transfers"))
    cols = lambda grain, df: df.select(F.lit(grain).alias("grain"), "holder_id", "day",
                                       F.col("total_kzt").cast("decimal(25,2)").alias("total_kzt"),
                                       F.col("n_transfers").cast("long").alias("n_transfers"))
    return cols("account", per_account).unionByName(cols("customer", per_customer))


def daily_transfer_totals(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return transfer_totals(bank.movements, bank.accounts)


DAILY_TRANSFER_TOTALS_SQL = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions
           WHERE status = 'completed' AND type = 'transfer' AND from_account_id IS NOT NULL)
SELECT 'account' AS grain, from_account_id AS holder_id, CAST(created_at AS DATE) AS day,
       SUM(amount_kzt) AS total_kzt, COUNT(*) AS n_transfers FROM t GROUP BY 2, 3
UNION ALL
SELECT 'customer', a.customer_id, CAST(t.created_at AS DATE), SUM(t.amount_kzt), COUNT(*)
FROM t JOIN accounts a ON a.account_id = t.from_account_id WHERE a.customer_id IS NOT NULL GROUP BY 2, 3
"""


# ------------------------------------------------------ customer balance summary

def valued_accounts(accounts: DataFrame, rates: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Active accounts with ``balance_kzt`` at the rates in force at ``as_of``; 0 where there is none."""
    active = accounts.filter(F.col("is_active") == F.lit(True)).select("customer_id", "currency", "balance")
    active = RateBook(rates).attach(active, F.col("currency"), F.lit(BASE_CURRENCY), ts_lit(as_of), "rate_kzt")
    converted = F.when(F.col("currency") == BASE_CURRENCY, F.col("balance").cast("decimal(26,8)")).when(
        F.col("currency").isin("USD", "EUR", "RUB"), (F.col("balance") * F.col("rate_kzt")).cast("decimal(26,8)"))
    return active.withColumn("balance_kzt", F.coalesce(converted, F.lit(0).cast("decimal(26,8)"))).drop("rate_kzt")


def balance_summary(customers: DataFrame, accounts: DataFrame, rates: DataFrame, ledger: DataFrame,
                    as_of: dt.datetime = AS_OF) -> DataFrame:
    """Per customer: active accounts in KZT, total, today's limit use and rank.

    Rates are looked up once per active account at ``as_of`` (broadcast);
    today's outgoing volume is pre-aggregated per customer before it meets
    the customer table; the rank is computed without a single-partition
    window.
    """
    cust = customers.select("customer_id", "full_name", F.col("status").alias("customer_status"),
                            "daily_limit_kzt")
    joined = cust.join(valued_accounts(accounts, rates, as_of), "customer_id", "left")
    element = F.struct(F.col("currency"), F.col("balance"),
                       F.coalesce(F.col("balance_kzt"), F.lit(0).cast("decimal(26,8)")).alias("balance_kzt"))
    grouped = joined.groupBy("customer_id", "full_name", "customer_status", "daily_limit_kzt").agg(
        F.to_json(F.collect_list(element), {"ignoreNullFields": "false"}).alias("accounts"),
        F.coalesce(F.sum("balance_kzt"), F.lit(0)).cast("decimal(38,8)").alias("total_balance_kzt"),
    )

    today = as_of.date()
    sent = outgoing_transfers(ledger.filter(day_range("created_at", today))).groupBy("from_account_id").agg(
        F.sum("amount_kzt").alias("sent"))
    used = sent.join(accounts.select(F.col("account_id").alias("from_account_id"), "customer_id"),
                     "from_account_id").groupBy("customer_id").agg(F.sum("sent").alias("used_kzt"))
    out = grouped.join(used, "customer_id", "left")
    limit = F.col("daily_limit_kzt")
    util = F.coalesce(percent_of(F.col("used_kzt"), F.when(limit != 0, limit)), F.lit(0))
    out = out.withColumn("daily_limit_utilization_percent", util.cast("decimal(38,2)"))
    out = global_rank(out, "total_balance_kzt", "balance_rank")
    return out.select("customer_id", "full_name", "customer_status", "daily_limit_kzt", "accounts",
                      "total_balance_kzt", "daily_limit_utilization_percent", "balance_rank")


CUSTOMER_BALANCE_TOTALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM customers),
r AS (SELECT from_currency, rate, ROW_NUMBER() OVER (PARTITION BY from_currency ORDER BY valid_from DESC, rate_id DESC) AS rn
      FROM exchange_rates WHERE to_currency = 'KZT' AND valid_from <= TIMESTAMP '2024-06-30 18:00:00'
       AND (valid_to IS NULL OR valid_to > TIMESTAMP '2024-06-30 18:00:00')),
a AS (SELECT a.customer_id, a.currency, a.balance,
             COALESCE(CASE WHEN a.currency = 'KZT' THEN a.balance
                           WHEN a.currency IN ('USD', 'EUR', 'RUB') THEN a.balance * r.rate END, 0) AS balance_kzt
      FROM accounts a LEFT JOIN r ON r.from_currency = a.currency AND r.rn = 1 WHERE a.is_active),
u AS (SELECT ac.customer_id, SUM(t.amount_kzt) AS used
      FROM (SELECT DISTINCT * FROM bank_transactions) t JOIN accounts ac ON ac.account_id = t.from_account_id
      WHERE t.status = 'completed' AND t.type = 'transfer' AND CAST(t.created_at AS DATE) = DATE '2024-06-30'
      GROUP BY 1),
s AS (SELECT c.customer_id, c.full_name, c.status AS customer_status, c.daily_limit_kzt,
             COALESCE(SUM(a.balance_kzt), 0) AS total_balance_kzt
      FROM c LEFT JOIN a ON a.customer_id = c.customer_id GROUP BY 1, 2, 3, 4)
SELECT s.*, CASE WHEN u.used IS NULL OR s.daily_limit_kzt IS NULL OR s.daily_limit_kzt = 0 THEN 0
                 ELSE ROUND(u.used * 100 / s.daily_limit_kzt, 2) END AS daily_limit_utilization_percent,
       RANK() OVER (ORDER BY s.total_balance_kzt DESC) AS balance_rank
FROM s LEFT JOIN u ON u.customer_id = s.customer_id
"""


def customer_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return balance_summary(bank.customers, bank.accounts, bank.rates, bank.movements)


def leaderboard(customers: DataFrame, accounts: DataFrame, rates: DataFrame, k: int = 10, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The first ``k`` customers by total balance (ties by customer id).

    Everybody with a higher total than one of them is among them too, so their ranks among all
    customers follow from these ``k`` rows alone.
    """
    totals = valued_accounts(accounts, rates, as_of).groupBy("customer_id").agg(F.sum("balance_kzt").alias("total"))
    total = F.coalesce("total", F.lit(0)).cast("decimal(38,8)").alias("total_balance_kzt")
    largest = F.col("total_balance_kzt").desc()
    top = customers.select("customer_id", "full_name").join(totals, "customer_id", "left").select(
        "customer_id", "full_name", total).orderBy(largest, "customer_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(largest, "customer_id")).cast("int").alias("position"), "customer_id",
                      "full_name", "total_balance_kzt", F.rank().over(Window.orderBy(largest)).cast("int").alias("balance_rank"))


def balance_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return leaderboard(bank.customers, bank.accounts, bank.rates)


# -------------------------------------------------------------- point lookups
# Repeated records are removed after filtering, so the filters reach the Parquet scan.

def active_account_by_number(accounts: DataFrame, number: str) -> DataFrame:
    return accounts.filter((F.col("account_number") == number) & (F.col("is_active") == F.lit(True))).select(
        "account_id", "customer_id")


BUSIEST_ACCOUNT_NUMBER = "KZ587024107368787123"


def account_lookup(spark: SparkSession, root: str) -> DataFrame:
    return active_account_by_number(Bank(spark, root).accounts, BUSIEST_ACCOUNT_NUMBER)


ACCOUNT_LOOKUP_SQL = """
SELECT account_id, customer_id FROM accounts
WHERE account_number = 'KZ587024107368787123' AND is_active
"""

SAMPLE_TIN = "300007368787"


def customers_by_tin(customers: DataFrame, tin: str) -> DataFrame:
    return customers.filter(F.col("tin") == tin).distinct()


def customer_by_tin(spark: SparkSession, root: str) -> DataFrame:
    return customers_by_tin(Bank(spark, root).raw("customers"), SAMPLE_TIN)


CUSTOMER_BY_TIN_SQL = "SELECT DISTINCT * FROM customers WHERE tin = '300007368787'"


def customers_by_email(customers: DataFrame, email) -> DataFrame:
    """Customers whose e-mail equals ``email`` ignoring case (Unicode case mapping)."""
    value = F.lit(email) if isinstance(email, str) else email
    return customers.filter(F.lower(F.col("email")) == F.lower(value)).distinct()


def customer_by_email(spark: SparkSession, root: str) -> DataFrame:
    customers = Bank(spark, root).raw("customers")
    probe = customers.filter(F.col("email").isNotNull()).orderBy("customer_id").limit(1).select(
        F.upper("email").alias("email"))
    return customers_by_email(customers, probe.scalar())


CUSTOMER_BY_EMAIL_SQL = """
SELECT DISTINCT * FROM customers
WHERE lower(email) = lower((SELECT upper(email) FROM customers WHERE email IS NOT NULL
                            ORDER BY customer_id LIMIT 1))
"""


def transfers_since(ledger: DataFrame, as_of: dt.datetime = AS_OF, days: int = 7) -> DataFrame:
    """Completed transfers since midnight ``days`` before ``as_of``, newest first; no upper bound."""
    since = dt.datetime.combine(as_of.date() - dt.timedelta(days=days), dt.time())
    rows = ledger.filter((F.col("created_at") >= ts_lit(since)) & (F.col("status") == "completed")
                         & (F.col("type") == "transfer"))
    return rows.select("transaction_id", "from_account_id", "to_account_id", "amount", "currency",
                       "amount_kzt", "created_at").distinct().orderBy(F.col("created_at").desc())


def recent_transfers(spark: SparkSession, root: str) -> DataFrame:
    return transfers_since(Bank(spark, root).raw("bank_transactions"))


RECENT_TRANSFERS_SQL = """
SELECT DISTINCT transaction_id, from_account_id, to_account_id, amount, currency, amount_kzt, created_at
FROM bank_transactions
WHERE status = 'completed' AND type = 'transfer' AND created_at >= TIMESTAMP '2024-06-23 00:00:00'
"""


def sent_on_day(ledger: DataFrame, account_id: int, day: dt.date) -> DataFrame:
    """Exactly one row: completed KZT volume sent by one account on one day (null if none)."""
    rows = ledger.filter((F.col("from_account_id") == account_id) & (F.col("status") == "completed")
                         & day_range("created_at", day)).select("transaction_id", "amount_kzt").distinct()
    return rows.agg(F.sum("amount_kzt").cast("decimal(25,2)").alias("total_kzt"),
                    F.count(F.lit(1)).alias("n"))


def account_daily_total(spark: SparkSession, root: str) -> DataFrame:
    return sent_on_day(Bank(spark, root).raw("bank_transactions"), 1, dt.date(2024, 6, 30))


ACCOUNT_DAILY_TOTAL_SQL = """
SELECT SUM(amount_kzt) AS total_kzt, COUNT(*) AS n
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE from_account_id = 1 AND status = 'completed' AND CAST(created_at AS DATE) = DATE '2024-06-30'
"""
