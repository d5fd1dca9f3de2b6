"""Suspicious-activity detection and sender fan-out on the ledger.

All three rules count only completed ledger rows whose sender account is
known and owned by a known customer.  That ownership test is a property of
the account, so each rule aggregates or filters the ledger first and joins
the (much smaller) result to accounts and customers afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kassa.functions.timex import clock_hour
from kassa.session import checkpointed
from kassa.sources.tables import Bank

LARGE_KZT = "5000000.00"
MAX_PER_HOUR = 10
RAPID_SECONDS = 60
# Transaction ids per chunk when scanning one sender's history in id order.
ID_CHUNK = 1 << 20

REASON_LARGE = "Large transaction (> 5,000,000 KZT)"
REASON_FREQUENT = "High frequency (>10 transactions/hour)"
REASON_RAPID = "Rapid sequential transfer (<60 seconds between)"


def owners(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Sender accounts with their owner's name and tax number (inner matches)."""
    cust = customers.select("customer_id", "full_name", "tin")
    return accounts.select(F.col("account_id").alias("from_account_id"), "account_number", "customer_id").join(
        cust, "customer_id").drop("customer_id")


def completed_sends(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("status") == "completed") & F.col("from_account_id").isNotNull())


def large_transactions(ledger: DataFrame, accounts: DataFrame, customers: DataFrame,
                       large: str = LARGE_KZT) -> DataFrame:
    big = completed_sends(ledger).filter(F.col("amount_kzt") > F.lit(large).cast("decimal(15,2)"))
    return big.join(owners(accounts, customers), "from_account_id").select(
        "transaction_id", "created_at", "amount_kzt", "account_number", "full_name", "tin")


def frequent_senders(ledger: DataFrame, accounts: DataFrame, customers: DataFrame,
                     max_per_hour: int = MAX_PER_HOUR) -> DataFrame:
    """Senders with more than ``max_per_hour`` completed rows in a clock hour; earliest such hour."""
    hours = completed_sends(ledger).groupBy("from_account_id", clock_hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"))
    first = hours.filter(F.col("n") > max_per_hour).groupBy("from_account_id").agg(F.min("hour").alias("first_hour"))
    return first.join(owners(accounts, customers), "from_account_id").select(
        F.col("from_account_id").alias("account_id"), "account_number", "full_name", "tin", "first_hour")


def rapid_flags(ledger: DataFrame, seconds: int = RAPID_SECONDS, chunk: int = ID_CHUNK) -> DataFrame:
    """Completed rows created under ``seconds`` after any lower-id row of the same sender.

    Equivalent to: the latest ``created_at`` among the sender's lower ids is
    later than ``created_at - seconds`` (the difference is signed, so an
    earlier timestamp on a higher id is flagged too).  Each sender's rows are
    cut into id chunks so that one very busy sender never lands in a single
    task: a window runs inside each chunk, and the latest timestamp of all
    earlier chunks comes from a prefix maximum over per-chunk maxima.
    """
    rows = completed_sends(ledger).select(
        "transaction_id", "from_account_id", "created_at", "amount_kzt",
        F.floor(F.col("transaction_id") / F.lit(chunk)).alias("chunk"))
    inside = Window.partitionBy("from_account_id", "chunk").orderBy("transaction_id").rowsBetween(
        Window.unboundedPreceding, -1)
    rows = rows.withColumn("in_chunk", F.max("created_at").over(inside))
    per_chunk = rows.groupBy("from_account_id", "chunk").agg(F.max("created_at").alias("chunk_max"))
    earlier = Window.partitionBy("from_account_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_chunk.select("from_account_id", "chunk", F.max("chunk_max").over(earlier).alias("before_chunk"))
    latest_lower = F.greatest(F.col("in_chunk"), F.col("before_chunk"))
    cutoff = F.col("created_at") - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))
    flagged = rows.join(prior, ["from_account_id", "chunk"]).filter(latest_lower > cutoff)
    return flagged.select("transaction_id", "from_account_id", "created_at", "amount_kzt")


def rapid_transfers(ledger: DataFrame, accounts: DataFrame, customers: DataFrame,
                    seconds: int = RAPID_SECONDS) -> DataFrame:
    return rapid_flags(ledger, seconds).join(owners(accounts, customers), "from_account_id").select(
        "transaction_id", "created_at", "amount_kzt", "account_number", "full_name", "tin")


def suspicious(ledger: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Bag union of the three rules, newest first; a row may appear under two reasons.

    The completed rows are stored once, in the columns that the rules need, instead of being prepared for each rule.
    """
    ledger = checkpointed(completed_sends(ledger).select(
        "transaction_id", "from_account_id", "status", "amount_kzt", "created_at"))
    cols = ["transaction_id", "created_at", "amount_kzt", "reason", "full_name", "tin", "account_number"]
    large = large_transactions(ledger, accounts, customers).withColumn("reason", F.lit(REASON_LARGE))
    freq = frequent_senders(ledger, accounts, customers).select(
        F.lit(None).cast("long").alias("transaction_id"), F.col("first_hour").alias("created_at"),
        F.lit(None).cast("decimal(15,2)").alias("amount_kzt"), F.lit(REASON_FREQUENT).alias("reason"),
        "full_name", "tin", "account_number")
    rapid = rapid_transfers(ledger, accounts, customers).withColumn("reason", F.lit(REASON_RAPID))
    return large.select(cols).unionByName(freq.select(cols)).unionByName(rapid.select(cols)).orderBy(
        F.col("created_at").desc())


def _bank(spark, root):
    bank = Bank(spark, root)
    return bank.movements, bank.accounts, bank.customers


def flag_large_transactions(spark: SparkSession, root: str) -> DataFrame:
    return large_transactions(*_bank(spark, root))


def flag_frequent_senders(spark: SparkSession, root: str) -> DataFrame:
    return frequent_senders(*_bank(spark, root))


def flag_rapid_transfers(spark: SparkSession, root: str) -> DataFrame:
    return rapid_transfers(*_bank(spark, root))


def suspicious_activity(spark: SparkSession, root: str) -> DataFrame:
    return suspicious(*_bank(spark, root))


_OWNED = """
WITH t AS (SELECT DISTINCT * FROM bank_transactions WHERE status = 'completed'),
a AS (SELECT DISTINCT * FROM accounts), c AS (SELECT DISTINCT * FROM customers),
o AS (SELECT a.account_id, a.account_number, c.full_name, c.tin FROM a JOIN c ON c.customer_id = a.customer_id),
s AS (SELECT t.*, o.account_number, o.full_name, o.tin FROM t JOIN o ON o.account_id = t.from_account_id)
"""

FLAG_LARGE_TRANSACTIONS_SQL = _OWNED + """
SELECT transaction_id, created_at, amount_kzt, account_number, full_name, tin FROM s WHERE amount_kzt > 5000000.00
"""

FLAG_FREQUENT_SENDERS_SQL = _OWNED + """
, h AS (SELECT from_account_id, account_number, full_name, tin, date_trunc('hour', created_at) AS hour, COUNT(*) AS n
        FROM s GROUP BY ALL)
SELECT from_account_id AS account_id, account_number, full_name, tin, MIN(hour) AS first_hour
FROM h WHERE n > 10 GROUP BY 1, 2, 3, 4
"""

FLAG_RAPID_TRANSFERS_SQL = _OWNED + """
SELECT DISTINCT x.transaction_id, x.created_at, x.amount_kzt, x.account_number, x.full_name, x.tin
FROM s x JOIN s y ON x.from_account_id = y.from_account_id AND y.transaction_id < x.transaction_id
WHERE x.created_at - y.created_at < INTERVAL 60 SECOND
"""

SUSPICIOUS_ACTIVITY_SQL = _OWNED + """
, h AS (SELECT from_account_id, account_number, full_name, tin, date_trunc('hour', created_at) AS hour, COUNT(*) AS n
        FROM s GROUP BY ALL)
SELECT transaction_id, created_at, amount_kzt, 'Large transaction (> 5,000,000 KZT)' AS reason, full_name, tin,
       account_number FROM s WHERE amount_kzt > 5000000.00
UNION ALL
SELECT NULL, MIN(hour), NULL, 'High frequency (>10 transactions/hour)', full_name, tin, account_number
FROM h WHERE n > 10 GROUP BY from_account_id, account_number, full_name, tin
UNION ALL
SELECT DISTINCT x.transaction_id, x.created_at, x.amount_kzt, 'Rapid sequential transfer (<60 seconds between)',
       x.full_name, x.tin, x.account_number
FROM s x JOIN s y ON x.from_account_id = y.from_account_id AND y.transaction_id < x.transaction_id
WHERE x.created_at - y.created_at < INTERVAL 60 SECOND
"""


# -------------------------------------------------------------------- fan-out

def fanout_rows(ledger: DataFrame) -> DataFrame:
    return ledger.filter((F.col("status") == "completed") & F.col("from_account_id").isNotNull()
                         & F.col("to_account_id").isNotNull())


def fanout(ledger: DataFrame, min_receivers: int = 20) -> DataFrame:
    """Exact distinct receivers per sender beside volume and rows, above a threshold.

    Spark plans the distinct count as a first aggregation on (sender,
    receiver), combined map-side, so a hot sender is spread over its
    receivers before the final per-sender aggregation.
    """
    agg = fanout_rows(ledger).groupBy("from_account_id").agg(
        F.count_distinct("to_account_id").alias("receivers"),
        F.sum("amount_kzt").cast("decimal(25,2)").alias("volume_kzt"),
        F.count(F.lit(1)).alias("n"))
    return agg.filter(F.col("receivers") > min_receivers)


def sender_fanout(spark: SparkSession, root: str) -> DataFrame:
    return fanout(Bank(spark, root).movements)


SENDER_FANOUT_SQL = """
SELECT from_account_id, COUNT(DISTINCT to_account_id) AS receivers, SUM(amount_kzt) AS volume_kzt, COUNT(*) AS n
FROM (SELECT DISTINCT * FROM bank_transactions)
WHERE status = 'completed' AND from_account_id IS NOT NULL AND to_account_id IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT to_account_id) > 20
"""


def hll_estimate(col: str, lg_k: int):
    """Distinct-count estimate from a mergeable HLL sketch.

    The sketch is built per partition and merged, so a hot group never has
    to be gathered in one place.  Small groups stay in the sketch's exact
    coupon-list mode; large ones have a relative standard error of about
    ``1.04 / sqrt(2 ** lg_k)``.
    """
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)))


def approx_fanout(ledger: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct receivers per sender (no threshold); ``n`` is exact."""
    return fanout_rows(ledger).groupBy("from_account_id").agg(
        hll_estimate("to_account_id", lg_k).cast("long").alias("receivers_approx"),
        F.count(F.lit(1)).alias("n"))


def approx_sender_fanout(spark: SparkSession, root: str) -> DataFrame:
    return approx_fanout(Bank(spark, root).movements)


def approx_daily_senders(ledger: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct senders per day; ``n`` counts rows, repeats included."""
    rows = ledger.filter((F.col("status") == "completed") & F.col("from_account_id").isNotNull())
    return rows.groupBy(F.to_date("created_at").alias("day")).agg(
        hll_estimate("from_account_id", lg_k).cast("double").alias("senders_approx"),
        F.count(F.lit(1)).alias("n"))


def approx_daily_active_senders(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_senders(Bank(spark, root).raw("bank_transactions"))


# --------------------------------------------------------- description search

SEARCH_PATTERNS = ["%payment%", "%оплата%"]
SEARCH_RANGE = ("10000.00", "50000.00")


def description_search(ledger: DataFrame, patterns=SEARCH_PATTERNS, lo=SEARCH_RANGE[0],
                       hi=SEARCH_RANGE[1]) -> DataFrame:
    """Rows whose description matches any case-sensitive LIKE pattern, amount in [lo, hi]."""
    match = None
    for p in patterns:
        cond = F.col("description").like(p)
        match = cond if match is None else (match | cond)
    rows = ledger.filter(F.col("amount_kzt").between(F.lit(lo).cast("decimal(15,2)"), F.lit(hi).cast("decimal(15,2)"))
                         & match)
    return rows.select("transaction_id", "amount_kzt", "description").distinct()


def ledger_description_search(spark: SparkSession, root: str) -> DataFrame:
    return description_search(Bank(spark, root).raw("bank_transactions"))


LEDGER_DESCRIPTION_SEARCH_SQL = """
SELECT DISTINCT transaction_id, amount_kzt, description FROM bank_transactions
WHERE (description LIKE '%payment%' OR description LIKE '%оплата%') AND amount_kzt BETWEEN 10000.00 AND 50000.00
"""
