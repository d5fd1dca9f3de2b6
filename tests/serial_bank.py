"""A plain-Python, one-request-at-a-time model of the transfer rules.

Written independently of the Spark code, from the rule table, to check the
distributed settlement exactly on small inputs.
"""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _once(rows, key):
    seen, out = set(), []
    for r in rows:
        if r[key] not in seen:
            seen.add(r[key])
            out.append(r)
    return out


def q2(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def q6(x):
    return None if x is None else Decimal(x).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)


class Snapshot:
    def __init__(self, root):
        self.customers = {c["customer_id"]: c for c in _once(_rows(root, "customers"), "customer_id")}
        self.accounts = _rows(root, "accounts")
        self.by_number = {a["account_number"]: a for a in self.accounts if a["customer_id"] in self.customers}
        self.rates = _rows(root, "exchange_rates")
        self.ledger = _once(_rows(root, "bank_transactions"), "transaction_id")
        self.requests = sorted(_once(_rows(root, "transfer_requests"), "request_id"),
                               key=lambda r: (r["requested_at"], r["request_id"]))
        self.base = defaultdict(Decimal)
        for t in self.ledger:
            if t["status"] == "completed" and t["type"] == "transfer" and t["from_account_id"] is not None:
                self.base[(t["from_account_id"], t["created_at"].date())] += t["amount_kzt"]

    def rate(self, f, t, ts):
        best = None
        for r in self.rates:
            if r["from_currency"] == f and r["to_currency"] == t and f is not None and t is not None \
                    and r["valid_from"] <= ts and (r["valid_to"] is None or r["valid_to"] > ts):
                if best is None or (r["valid_from"], r["rate_id"]) > (best["valid_from"], best["rate_id"]):
                    best = r
        return None if best is None else best["rate"]


def _ne(a, b):
    """SQL a <> b: None when either is null."""
    return None if a is None or b is None else a != b


def judge(snap, req, balance, used):
    """(code, amount_kzt, converted) for one request against the given state."""
    s, r = snap.by_number.get(req["from_account_number"]), snap.by_number.get(req["to_account_number"])
    if s is None or r is None:
        return "ACCNF", None, None
    if s["is_active"] is False or r["is_active"] is False:
        return "ACCIN", None, None
    sc, rc = snap.customers[s["customer_id"]], snap.customers[r["customer_id"]]
    if _ne(sc["status"], "active") or _ne(rc["status"], "active"):
        return "CUSBL", None, None
    if _ne(req["currency"], s["currency"]):
        return "CURMM", None, None
    amount, t = req["amount"], req["requested_at"]
    bal = balance[s["account_id"]]
    if bal is not None and amount is not None and bal < amount:
        return "INSUB", None, None
    to_kzt = Decimal(1) if req["currency"] == "KZT" else snap.rate(req["currency"], "KZT", t)
    if req["currency"] is not None and req["currency"] != "KZT" and to_kzt is None:
        return "EXCNF", None, None
    kzt = q2(amount * to_kzt) if amount is not None and to_kzt is not None else None
    limit = sc["daily_limit_kzt"]
    if kzt is not None and limit is not None and used[(s["account_id"], t.date())] + kzt > limit:
        return "LIMEX", None, None
    if s["currency"] is not None and r["currency"] is not None and s["currency"] == r["currency"]:
        cross = Decimal(1)
    else:
        cross = snap.rate(s["currency"], r["currency"], t)
        if cross is None:
            r1, r2 = snap.rate(s["currency"], "KZT", t), snap.rate("KZT", r["currency"], t)
            cross = q6(r1 * r2) if r1 is not None and r2 is not None else None
    if cross is None and _ne(s["currency"], r["currency"]):
        return "EXCNF", None, None
    if amount is None:
        return "23502", None, None
    return "00000", kzt, (q2(amount * cross) if cross is not None else None)


def run(root, sequential=True):
    """Outcomes per request_id and final balances per account_id."""
    snap = Snapshot(root)
    balance = {a["account_id"]: a["balance"] for a in snap.accounts}
    used = defaultdict(Decimal, snap.base)
    out = {}
    for req in snap.requests:
        code, kzt, conv = judge(snap, req, balance if sequential else {**{a["account_id"]: a["balance"] for a in snap.accounts}},
                                used if sequential else defaultdict(Decimal, snap.base))
        out[req["request_id"]] = (code, kzt, conv)
        if code == "00000" and sequential:
            s, r = snap.by_number[req["from_account_number"]], snap.by_number[req["to_account_number"]]
            if balance[s["account_id"]] is not None:
                balance[s["account_id"]] -= req["amount"]
            if balance[r["account_id"]] is not None and conv is not None:
                balance[r["account_id"]] += conv
            if kzt is not None:
                used[(s["account_id"], req["requested_at"].date())] += kzt
    return out, balance
