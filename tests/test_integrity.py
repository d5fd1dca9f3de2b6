"""Integrity jobs against reference SQL, plus a serial check of the validated load."""

from __future__ import annotations

import pytest

from kassa.plans import integrity as ig
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

NAMES = ["customer_rule_check", "account_rule_check", "transaction_rule_check", "tin_duplicate_groups",
         "exchange_rate_key_check", "transaction_primary_key_check", "transaction_account_fk_check",
         "customers_without_accounts", "account_transaction_orphans", "accounts_not_in_customers",
         "accounts_per_customer", "currency_balance_stats"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    df = getattr(ig, name)(spark, root)
    sql = getattr(ig, name.upper() + "_SQL")
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(root), sql, df.columns))


def test_repeated_rows_are_removed_after_their_references_are_known(spark):
    ledger = spark.createDataFrame([(1, 10, 99), (1, 10, 99), (2, None, 10), (3, 98, 98)],
                                   "transaction_id long, from_account_id long, to_account_id long")
    accounts = spark.createDataFrame([(10,), (11,)], "account_id long")
    assert sorted(map(tuple, ig.missing_accounts(ledger, accounts).collect())) == [
        (1, "to_account_id", 99), (3, "from_account_id", 98), (3, "to_account_id", 98)]
    assert sorted(map(str, map(tuple, ig.account_ledger_orphans(accounts, ledger).collect()))) == [
        "('account', 11, None)", "('ledger', 98, 3)", "('ledger', 99, 1)"]
