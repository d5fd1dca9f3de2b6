"""A plain-Python model of payroll batches, written from the rules, for exact checks."""

from __future__ import annotations

import json
from decimal import Decimal, InvalidOperation

from tests.serial_bank import Snapshot, _once, _rows, q2


def _amount(v):
    if isinstance(v, bool) or v is None:
        return None
    try:
        d = Decimal(v) if isinstance(v, str) else Decimal(str(v))
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    d = q2(d)
    return d if abs(d) < Decimal(10) ** 13 else None


def _payments(text):
    if text is None:
        return None
    try:
        arr = json.loads(text, parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(arr, list) or not all(isinstance(e, dict) for e in arr):
        return None
    out = []
    for i, e in enumerate(arr, 1):
        iin = e.get("iin")
        desc = e.get("description")
        out.append((i, None if iin is None else str(iin), _amount(e.get("amount")),
                    None if desc is None else str(desc)))
    return out


def run(root):
    snap = Snapshot(root)
    batches = sorted(_once(_rows(root, "salary_batches"), "batch_id"), key=lambda b: (b["requested_at"], b["batch_id"]))
    by_number = {a["account_number"]: a for a in snap.accounts}
    payee = {}
    for a in sorted(snap.accounts, key=lambda a: a["account_id"]):
        c = snap.customers.get(a["customer_id"])
        if a["is_active"] is True and c is not None and c["tin"] not in payee:
            payee[c["tin"]] = (a, c)
    avail = {}
    summary, payments = {}, {}
    for b in batches:
        pays = _payments(b["payments_json"])
        comp = by_number.get(b["company_account_number"])
        cur = comp["currency"] if comp else None
        total = None
        if pays:
            known = [p[2] for p in pays if p[2] is not None]
            total = sum(known, Decimal(0)) if known else None
        judged = []
        for pos, iin, amount, _ in pays or []:
            hit = payee.get(iin)
            t = b["requested_at"]
            code, rate, conv, pid = None, None, None, None
            if hit is None:
                code = "EMP001"
            elif hit[1]["status"] is not None and hit[1]["status"] != "active":
                code = "EMP002"
            else:
                pc = hit[0]["currency"]
                direct = snap.rate(cur, pc, t)
                if cur is not None and pc is not None and cur != pc and direct is None:
                    code = "EXC001"
                elif amount is None or (cur is not None and cur != "KZT" and snap.rate(cur, "KZT", t) is None):
                    code = "23502"
                else:
                    rate = Decimal(1) if (cur is not None and cur == pc) else direct
                    conv = q2(amount * rate) if rate is not None else None
                    pid = hit[0]["account_id"]
            judged.append((b["batch_id"], pos, iin, amount, "failed" if code else "success", code, pid, rate, conv))
        if pays is None:
            status = "bad_json"
        elif comp is None:
            status = "company_not_found"
        elif comp["is_active"] is False:
            status = "company_inactive"
        elif (snap.customers.get(comp["customer_id"]) or {}).get("status") not in (None, "active"):
            status = "company_customer_inactive"
        else:
            key = comp["account_id"]
            if key not in avail:
                avail[key] = comp["balance"]
            if avail[key] is not None and total is not None and avail[key] < total:
                status = "insufficient_funds"
            else:
                status = "ok"
        processed = sum((p[3] for p in judged if p[4] == "success"), Decimal(0))
        if status == "ok":
            if avail[comp["account_id"]] is not None:
                avail[comp["account_id"]] -= processed
            for p in judged:
                payments[(p[0], p[1])] = p
        ok = status == "ok"
        summary[b["batch_id"]] = (status, cur, sum(1 for p in judged if p[4] == "success") if ok else None,
                                  sum(1 for p in judged if p[4] == "failed") if ok else None, total,
                                  processed if ok else None)
    return summary, payments
