"""Integrity jobs: declared column rules, keys, references and validated loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import quality as q
from kassa.operators.components import linked_groups
from kassa.operators.relational import not_in, orphans
from kassa.operators.uniqueness import key_conflicts
from kassa.plans.common import BANK_CURRENCIES
from kassa.session import checkpointed, run_dir
from kassa.sources.sinks import write_table
from kassa.sources.tables import Bank, read_table

CUSTOMER_STATUSES = ["active", "blocked", "frozen"]
TRANSACTION_TYPES = ["transfer", "deposit", "withdrawal"]
TRANSACTION_STATUSES = ["pending", "completed", "failed", "reversed"]


def customer_rules() -> list[q.Rule]:
    return [
        q.not_null("tin"), q.not_null("full_name"), q.exact_length("tin", 12), q.max_length("full_name", 100),
        q.max_length("phone", 20), q.max_length("email", 100), q.allowed("status", CUSTOMER_STATUSES),
    ]


def account_rules() -> list[q.Rule]:
    return [
        q.not_null("account_number"), q.max_length("account_number", 34), q.allowed("currency", BANK_CURRENCIES),
        q.check("balance_precision", F.abs(F.col("balance")) < F.lit(10 ** 13)),
    ]


def transaction_rules() -> list[q.Rule]:
    return [
        q.not_null("amount"), q.not_null("currency"), q.not_null("amount_kzt"), q.max_length("currency", 3),
        q.allowed("type", TRANSACTION_TYPES), q.allowed("status", TRANSACTION_STATUSES),
    ]


def _rule_sql(table, key, parts):
    cases = ", ".join(f"CASE WHEN {cond} THEN '{name}' END" for name, cond in parts)
    return (f"SELECT {key}, list_sort(list_filter([{cases}], lambda x: x IS NOT NULL)) AS failed_rules, "
            f"len(list_filter([{cases}], lambda x: x IS NOT NULL)) = 0 AS accepted FROM (SELECT DISTINCT * FROM {table})")


CUSTOMER_RULE_CHECK_SQL = _rule_sql("customers", "customer_id", [
    ("tin_not_null", "tin IS NULL"), ("full_name_not_null", "full_name IS NULL"), ("tin_length", "length(tin) <> 12"),
    ("full_name_length", "length(full_name) > 100"), ("phone_length", "length(phone) > 20"),
    ("email_length", "length(email) > 100"), ("status_allowed", "status NOT IN ('active', 'blocked', 'frozen')")])
ACCOUNT_RULE_CHECK_SQL = _rule_sql("accounts", "account_id", [
    ("account_number_not_null", "account_number IS NULL"), ("account_number_length", "length(account_number) > 34"),
    ("currency_allowed", "currency NOT IN ('KZT', 'USD', 'EUR', 'RUB')"),
    ("balance_precision", "abs(balance) >= 10000000000000")])
TRANSACTION_RULE_CHECK_SQL = _rule_sql("bank_transactions", "transaction_id", [
    ("amount_not_null", "amount IS NULL"), ("currency_not_null", "currency IS NULL"),
    ("amount_kzt_not_null", "amount_kzt IS NULL"), ("currency_length", "length(currency) > 3"),
    ("type_allowed", "type NOT IN ('transfer', 'deposit', 'withdrawal')"),
    ("status_allowed", "status NOT IN ('pending', 'completed', 'failed', 'reversed')")])


def rule_report(df: DataFrame, key: str, rules: list[q.Rule]) -> DataFrame:
    return q.check_rules(df, rules).select(key, "failed_rules", "accepted")


def customer_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return rule_report(Bank(spark, root).customers, "customer_id", customer_rules())


def account_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return rule_report(Bank(spark, root).accounts, "account_id", account_rules())


def transaction_rule_check(spark: SparkSession, root: str) -> DataFrame:
    return rule_report(Bank(spark, root).ledger, "transaction_id", transaction_rules())


# ---------------------------------------------------------------------- keys

def duplicate_groups(customers: DataFrame) -> DataFrame:
    """Tax numbers held by two or more distinct customers."""
    per = customers.select("tin", "customer_id").distinct()
    g = per.groupBy("tin").agg(F.count(F.lit(1)).alias("n_customers"), F.min("customer_id").alias("min_customer_id"))
    return g.filter(F.col("n_customers") >= 2)


def tin_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_groups(Bank(spark, root).raw("customers"))


TIN_DUPLICATE_GROUPS_SQL = """
SELECT tin, COUNT(DISTINCT customer_id) AS n_customers, MIN(customer_id) AS min_customer_id
FROM customers GROUP BY tin HAVING COUNT(DISTINCT customer_id) >= 2
"""


def unique_customer_keys(customers: DataFrame) -> DataFrame:
    """Both unique keys of customers enforced in customer-id order, as one row per customer id."""
    rows = checkpointed(customers.select("customer_id", "tin", F.monotonically_increasing_id().alias("row")))
    keys = [q.UniqueKey("customer_id", ["customer_id"]), q.UniqueKey("tin", ["tin"])]
    judged = rows.join(key_conflicts(rows, keys, "customer_id", "row"), "row", "left")
    per_id = judged.groupBy("customer_id").agg(F.bool_or(F.col("failed_keys").isNull()).alias("kept"),
                                               (F.count(F.lit(1)) - 1).alias("extra_copies"))
    return per_id.withColumn("rejected_on", F.when(~F.col("kept"), F.lit("tin")))


def customer_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return unique_customer_keys(Bank(spark, root).raw("customers"))


def master_ids(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One id for all customer records of a person: those linked by equal tax numbers or e-mail addresses.

    Spaces in tax numbers, spaces around addresses and the case of addresses don't count; nulls and
    empty values link nobody.
    """
    tin, email = F.replace("tin", F.lit(" "), F.lit("")), F.lower(F.trim("email"))
    values = F.array(*[F.when(v != "", F.concat(F.lit(kind), v)) for kind, v in (("tin ", tin), ("email ", email))])
    groups = linked_groups(customers.select(F.col("customer_id").alias("record"), F.explode(values).alias("value")))
    named = customers.select("customer_id").distinct().join(
        groups.withColumnRenamed("record", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("group", "customer_id").alias("master_id"))
    owned = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    totals = named.join(owned, "customer_id", "left").groupBy("master_id").agg(
        F.count(F.lit(1)).alias("n_records"), F.coalesce(F.sum("n"), F.lit(0)).alias("n_accounts"))
    return named.join(totals, "master_id").select("customer_id", "master_id", "n_records", "n_accounts")


def customer_master_ids(spark: SparkSession, root: str) -> DataFrame:
    """The mapping from customer ids to master ids, stored as a table."""
    bank, path = Bank(spark, root), run_dir(spark, "customer_master_ids")
    write_table(master_ids(bank.raw("customers"), bank.accounts), path)
    return spark.read.parquet(path)


def rate_key_conflicts(rates: DataFrame) -> DataFrame:
    key = ["from_currency", "to_currency", "valid_from"]
    kept = rates.groupBy(*key).agg(F.min("rate_id").alias("kept_rate_id"),
                                   F.min_by("rate", "rate_id").alias("kept_rate"))
    rows = rates.join(kept, [rates[c].eqNullSafe(kept[c]) for c in key]).filter(
        F.col("rate_id") != F.col("kept_rate_id"))
    return rows.select("rate_id", "kept_rate_id", (F.col("rate") == F.col("kept_rate")).alias("same_rate"))


def exchange_rate_key_check(spark: SparkSession, root: str) -> DataFrame:
    return rate_key_conflicts(Bank(spark, root).rates)


EXCHANGE_RATE_KEY_CHECK_SQL = """
WITH k AS (SELECT from_currency, to_currency, valid_from, MIN(rate_id) AS kept_rate_id FROM exchange_rates GROUP BY 1, 2, 3)
SELECT r.rate_id, k.kept_rate_id, r.rate = kr.rate AS same_rate
FROM exchange_rates r JOIN k USING (from_currency, to_currency, valid_from)
JOIN exchange_rates kr ON kr.rate_id = k.kept_rate_id WHERE r.rate_id <> k.kept_rate_id
"""


def primary_key_breaks(ledger: DataFrame) -> DataFrame:
    """Ids held by several rows, and whether those rows are identical (nulls equal)."""
    variants = ledger.groupBy(*ledger.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy("transaction_id").agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_v"))
    return per_id.filter(F.col("copies") > 1).select("transaction_id", "copies", (F.col("_v") == 1).alias("identical"))


def transaction_primary_key_check(spark: SparkSession, root: str) -> DataFrame:
    return primary_key_breaks(Bank(spark, root).raw("bank_transactions"))


TRANSACTION_PRIMARY_KEY_CHECK_SQL = """
WITH v AS (SELECT *, COUNT(*) AS n FROM bank_transactions GROUP BY ALL)
SELECT transaction_id, SUM(n) AS copies, COUNT(*) = 1 AS identical FROM v GROUP BY 1 HAVING SUM(n) > 1
"""


def ledger_references(ledger: DataFrame) -> DataFrame:
    """(transaction_id, column, account_id) for each non-null account reference."""
    sides = [F.struct(F.lit(c).alias("column"), F.col(c).alias("account_id")) for c in ("from_account_id", "to_account_id")]
    return ledger.select("transaction_id", F.inline(F.array(*sides))).filter(F.col("account_id").isNotNull())


def missing_accounts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """References to unknown accounts.  Repeated ledger rows count once, and only those with such references are compared."""
    ids = accounts.select("account_id")
    return ledger_references(ledger).join(ids, "account_id", "left_anti").select(
        "transaction_id", "column", "account_id").distinct()


def transaction_account_fk_check(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return missing_accounts(bank.raw("bank_transactions"), bank.accounts)


TRANSACTION_ACCOUNT_FK_CHECK_SQL = """
WITH t AS (SELECT DISTINCT transaction_id, from_account_id, to_account_id FROM bank_transactions)
SELECT transaction_id, 'from_account_id' AS "column", from_account_id AS account_id FROM t
WHERE from_account_id IS NOT NULL AND from_account_id NOT IN (SELECT account_id FROM accounts)
UNION ALL
SELECT transaction_id, 'to_account_id', to_account_id FROM t
WHERE to_account_id IS NOT NULL AND to_account_id NOT IN (SELECT account_id FROM accounts)
"""


# ------------------------------------------------------------------ orphans

def without_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    owners = accounts.select("customer_id").filter(F.col("customer_id").isNotNull())
    return customers.join(owners, "customer_id", "left_anti").select("customer_id", "full_name", "status")


def customers_without_accounts(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return without_accounts(bank.customers, bank.accounts)


CUSTOMERS_WITHOUT_ACCOUNTS_SQL = """
SELECT DISTINCT customer_id, full_name, status FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.customer_id = c.customer_id)
"""


def account_ledger_orphans(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    refs = ledger_references(ledger).select("transaction_id", "account_id")
    idle, unknown = orphans(accounts.select("account_id"), refs, "account_id", "account_id", "account", "ledger")
    return idle.select("side", "account_id", F.lit(None).cast("long").alias("transaction_id")).unionByName(
        unknown.select("side", "account_id", "transaction_id").distinct())


def account_transaction_orphans(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return account_ledger_orphans(bank.accounts, bank.raw("bank_transactions"))


ACCOUNT_TRANSACTION_ORPHANS_SQL = """
WITH r AS (SELECT DISTINCT transaction_id, from_account_id AS account_id FROM bank_transactions WHERE from_account_id IS NOT NULL
           UNION SELECT DISTINCT transaction_id, to_account_id FROM bank_transactions WHERE to_account_id IS NOT NULL)
SELECT 'account' AS side, a.account_id, NULL AS transaction_id FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.account_id = a.account_id)
UNION ALL
SELECT 'ledger', r.account_id, r.transaction_id FROM r WHERE r.account_id NOT IN (SELECT account_id FROM accounts)
"""


def accounts_not_in_customers(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return not_in(bank.accounts, "customer_id", bank.raw("customers"), "customer_id").select(
        "account_id", "customer_id", "account_number")


ACCOUNTS_NOT_IN_CUSTOMERS_SQL = """
SELECT account_id, customer_id, account_number FROM accounts WHERE customer_id NOT IN (SELECT customer_id FROM customers)
"""


def account_counts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    per = accounts.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"),
                                              F.count(F.when(F.col("is_active") == F.lit(True), 1)).alias("a"))
    rows = customers.select("customer_id").join(per, "customer_id", "left")
    return rows.select("customer_id", F.coalesce("n", F.lit(0)).alias("n_accounts"),
                       F.coalesce("a", F.lit(0)).alias("n_active"))


def accounts_per_customer(spark: SparkSession, root: str) -> DataFrame:
    bank = Bank(spark, root)
    return account_counts(bank.customers, bank.accounts)


ACCOUNTS_PER_CUSTOMER_SQL = """
SELECT c.customer_id, COUNT(a.account_id) AS n_accounts, COUNT(CASE WHEN a.is_active THEN 1 END) AS n_active
FROM (SELECT DISTINCT customer_id FROM customers) c LEFT JOIN accounts a ON a.customer_id = c.customer_id GROUP BY 1
"""


def currency_stats(accounts: DataFrame) -> DataFrame:
    from kassa.functions.money import exact_mean
    return accounts.groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_accounts"),
        exact_mean(F.sum("balance"), F.count("balance"), 2, 17).alias("avg_balance"))


def currency_balance_stats(spark: SparkSession, root: str) -> DataFrame:
    return currency_stats(Bank(spark, root).accounts)


CURRENCY_BALANCE_STATS_SQL = """
WITH g AS (SELECT currency, COUNT(*) AS n_accounts, CAST(SUM(balance) * 100 AS HUGEINT) AS s, COUNT(balance) AS c
           FROM accounts GROUP BY 1)
SELECT currency, n_accounts, CASE WHEN c > 0 THEN sign(s) * ((abs(s) * 2 + c) // (2 * c)) / 100.0 END AS avg_balance FROM g
"""


# ------------------------------------------------------------- validated loads

def _not_null_all(cols):
    return [q.not_null(c) for c in cols]


def bank_load() -> list[q.TableRules]:
    """The bank snapshot's tables, parents first, with their declared rules."""
    return [
        q.TableRules("customers", "customer_id",
                     _not_null_all(["customer_id"]) + customer_rules(),
                     [q.UniqueKey("unique_customer_id", ["customer_id"]), q.UniqueKey("unique_tin", ["tin"])]),
        q.TableRules("accounts", "account_id",
                     _not_null_all(["account_id", "account_number"]) + [
                         q.max_length("account_number", 34), q.allowed("currency", BANK_CURRENCIES)],
                     [q.UniqueKey("unique_account_id", ["account_id"]),
                      q.UniqueKey("unique_account_number", ["account_number"])],
                     [("customer_id", "customers", "customer_id", "customer_reference")]),
        q.TableRules("exchange_rates", "rate_id",
                     _not_null_all(["rate_id", "from_currency", "to_currency", "rate", "valid_from"]) + [
                         q.max_length("from_currency", 3), q.max_length("to_currency", 3)],
                     [q.UniqueKey("unique_rate_id", ["rate_id"]),
                      q.UniqueKey("unique_pair_start", ["from_currency", "to_currency", "valid_from"])]),
        q.TableRules("bank_transactions", "transaction_id",
                     _not_null_all(["transaction_id", "amount", "currency", "amount_kzt"]) + [
                         q.allowed("type", TRANSACTION_TYPES), q.allowed("status", TRANSACTION_STATUSES)],
                     [q.UniqueKey("unique_transaction_id", ["transaction_id"])],
                     [("from_account_id", "accounts", "account_id", "from_account_reference"),
                      ("to_account_id", "accounts", "account_id", "to_account_reference")]),
    ]


def hr_load() -> list[q.TableRules]:
    """The staffing tables, parents first, with their keys and references."""
    return [
        q.TableRules("departments", "dept_id", _not_null_all(["dept_id"]),
                     [q.UniqueKey("unique_dept_id", ["dept_id"])]),
        q.TableRules("staff", "emp_id", _not_null_all(["emp_id", "first_name"]),
                     [q.UniqueKey("unique_emp_id", ["emp_id"])],
                     [("dept_id", "departments", "dept_id", "dept_reference")]),
        q.TableRules("projects", "project_id",
                     _not_null_all(["project_id", "project_name"]) + [
                         q.check("end_not_before_start", F.col("end_date") >= F.col("start_date"))],
                     [q.UniqueKey("unique_project_id", ["project_id"])],
                     [("dept_id", "departments", "dept_id", "dept_reference")]),
        q.TableRules("assignments", "assignment_id",
                     _not_null_all(["assignment_id"]) + [q.check("hours_non_negative", F.col("hours_worked") >= 0)],
                     [q.UniqueKey("unique_assignment_id", ["assignment_id"])],
                     [("emp_id", "staff", "emp_id", "staff_reference"),
                      ("project_id", "projects", "project_id", "project_reference")]),
    ]


def validated_load(spark: SparkSession, tables: dict[str, DataFrame], specs: list[q.TableRules],
                   out: str) -> DataFrame:
    """Load tables parents first; store accepted rows and a quarantine under ``out``; return one row of counts per table."""
    accepted: dict[str, DataFrame] = {}
    counts = []
    for spec in specs:
        q.load_under_rules(tables[spec.name], spec, accepted, out)
        accepted[spec.name] = spark.read.parquet(f"{out}/accepted/{spec.name}")
        n = {kind: spark.read.parquet(f"{out}/{kind}/{spec.name}").agg(F.count(F.lit(1))).scalar()
             for kind in ("received", "accepted", "quarantine")}
        counts.append(spark.range(1).select(F.lit(spec.name).alias("table_name"), n["received"].alias("n_input"),
                                            n["accepted"].alias("n_accepted"), n["quarantine"].alias("n_rejected")))
    return reduce(DataFrame.unionByName, counts)


def bank_snapshot_validation(spark: SparkSession, root: str) -> DataFrame:
    specs = bank_load()
    tables = {s.name: read_table(spark, root, s.name) for s in specs}
    return validated_load(spark, tables, specs, run_dir(spark, "bank_snapshot_validation"))


def hr_load_validation(spark: SparkSession, root: str) -> DataFrame:
    specs = hr_load()
    tables = {s.name: read_table(spark, root, s.name) for s in specs}
    return validated_load(spark, tables, specs, run_dir(spark, "hr_load_validation"))
