"""Parents-first validated load against a row-at-a-time Python model of the same rules."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from kassa.plans import integrity


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _len_ok(v, n, exact=False):
    return v is None or (len(v) == n if exact else len(v) <= n)


def _in(v, allowed):
    return v is None or v in allowed


def model(root):
    checks = {
        "customers": lambda r, acc: all([r["customer_id"] is not None, r["tin"] is not None, r["full_name"] is not None,
                                         _len_ok(r["tin"], 12, True), _len_ok(r["full_name"], 100),
                                         _len_ok(r["phone"], 20), _len_ok(r["email"], 100),
                                         _in(r["status"], {"active", "blocked", "frozen"})]),
        "accounts": lambda r, acc: all([r["account_id"] is not None, r["account_number"] is not None,
                                        _len_ok(r["account_number"], 34), _in(r["currency"], {"KZT", "USD", "EUR", "RUB"}),
                                        r["customer_id"] is None or r["customer_id"] in acc["customers"]]),
        "exchange_rates": lambda r, acc: all([r[c] is not None for c in ("rate_id", "from_currency", "to_currency",
                                                                           "rate", "valid_from")]
                                             + [_len_ok(r["from_currency"], 3), _len_ok(r["to_currency"], 3)]),
        "bank_transactions": lambda r, acc: all([r[c] is not None for c in ("transaction_id", "amount", "currency",
                                                                              "amount_kzt")]
                                                + [_in(r["type"], {"transfer", "deposit", "withdrawal"}),
                                                   _in(r["status"], {"pending", "completed", "failed", "reversed"}),
                                                   r["from_account_id"] is None or r["from_account_id"] in acc["accounts"],
                                                   r["to_account_id"] is None or r["to_account_id"] in acc["accounts"]]),
    }
    keys = {"customers": [("customer_id",), ("tin",)], "accounts": [("account_id",), ("account_number",)],
            "exchange_rates": [("rate_id",), ("from_currency", "to_currency", "valid_from")],
            "bank_transactions": [("transaction_id",)]}
    order = {"customers": "customer_id", "accounts": "account_id", "exchange_rates": "rate_id",
             "bank_transactions": "transaction_id"}
    accepted_ids, out = {}, {}
    for name in ("customers", "accounts", "exchange_rates", "bank_transactions"):
        rows = sorted(_rows(root, name), key=lambda r: (r[order[name]] is None, r[order[name]] or 0))
        taken = {k: set() for k in keys[name]}
        ok = 0
        ids = set()
        for r in rows:
            if not checks[name](r, accepted_ids):
                continue
            vals = {k: tuple(r[c] for c in k) for k in keys[name]}
            if any(None not in v and v in taken[k] for k, v in vals.items()):
                continue
            for k, v in vals.items():
                if None not in v:
                    taken[k].add(v)
            ok += 1
            ids.add(r[order[name]])
        accepted_ids[name] = ids
        out[name] = (len(rows), ok, len(rows) - ok)
    return out


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_bank_load_counts_match_model(spark, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    got = {r["table_name"]: (r["n_input"], r["n_accepted"], r["n_rejected"])
           for r in integrity.bank_snapshot_validation(spark, root).collect()}
    assert got == model(root)
