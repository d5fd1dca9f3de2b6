"""Effective privileges against a recursive SQL closure."""

from __future__ import annotations

import pytest

from kassa.plans import access
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_recursive_sql(spark, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    df = access.effective_privileges(spark, root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(root), access.EFFECTIVE_PRIVILEGES_SQL, df.columns))


def test_chain_inherits_privileges(spark, sf001):
    rows = {(r["grantee"], r["privilege"], r["object_name"]) for r in access.effective_privileges(spark, sf001).collect()}
    assert ("supervisor", "SELECT", "accounts") in rows
    assert ("viewer", "DELETE", "accounts") not in rows
