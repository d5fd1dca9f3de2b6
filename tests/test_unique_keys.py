"""Unique keys and validated loads against inserting one row at a time."""

from __future__ import annotations

import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassa.operators import quality
from kassa.operators.components import linked_groups
from kassa.operators.uniqueness import UniqueKey, key_conflicts
from kassa.plans import integrity

KEYS = [UniqueKey("id", ["id"]), UniqueKey("pair", ["a", "b"]), UniqueKey("tin", ["tin"])]


def inserted(rows, keys, columns, before=()):
    """Row number -> names of the keys it lost on, for rows inserted one at a time."""
    taken, out = {key.name: set() for key in keys}, {}
    for number, row in [(None, r) for r in before] + sorted(enumerate(rows), key=lambda r: (r[1][0] is not None, r[1][0] or 0, r[0])):
        values = dict(zip(columns, row))
        held = {key.name: tuple(values[c] for c in key.cols) for key in keys}
        lost = [name for name, v in held.items() if None not in v and v in taken[name]]
        if lost:
            out[number] = lost
        else:
            for name, v in held.items():
                taken[name].add(v)
    return {n: lost for n, lost in out.items() if n is not None}


def conflicts(spark, rows, keys, schema, existing=None):
    numbered = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"row long, {schema}")
    old = spark.createDataFrame(existing, schema) if existing else None
    return {r["row"]: r["failed_keys"] for r in key_conflicts(numbered, keys, "id", "row", old).collect()}


@pytest.mark.parametrize("seed", range(4))
def test_several_keys_equal_serial_insertion(spark, seed):
    rng = random.Random(seed)
    some = lambda n: rng.choice([None, *range(n)])
    rows = [(some(60), some(9), some(9), str(some(70))) for _ in range(150)]  # ids repeat with other contents
    schema, columns = "id long, a int, b int, tin string", ["id", "a", "b", "tin"]
    assert conflicts(spark, rows, KEYS, schema) == inserted(rows, KEYS, columns)
    old = [(1000, 1, 1, "3"), (3, None, 2, "x")]
    assert conflicts(spark, rows, KEYS, schema, old) == inserted(rows, KEYS, columns, old)
    assert conflicts(spark, rows, KEYS[2:], schema) == inserted(rows, KEYS[2:], columns)


def test_long_chain_of_conflicts(spark):
    """Each row shares one key with the row before and one with the row after."""
    rows = [(i, (i + 1) // 2, i // 2) for i in range(10_000)] + [(20_000 + i, 0, -1) for i in range(500)]
    keys = [UniqueKey("a", ["a"]), UniqueKey("b", ["b"])]
    assert conflicts(spark, rows, keys, "id long, a long, b long") == inserted(rows, keys, ["id", "a", "b"])


def test_linked_groups(spark):
    rng = random.Random(1)
    order = rng.sample(range(400), 400)
    pairs = [(record, f"v{i // 2}") for i, record in enumerate(order[:300])] + [
        (record, f"w{(i + 1) // 2}") for i, record in enumerate(order[:300])] + [(r, "hot") for r in order[300:380]]
    pairs += [(order[390], None), (order[391], "alone")]
    got = {r["record"]: r["group"] for r in linked_groups(spark.createDataFrame(pairs, "record long, value string")).collect()}
    want = dict.fromkeys(order[:300], min(order[:300])) | dict.fromkeys(order[300:380], min(order[300:380]))
    assert got == want | {order[391]: order[391]}


def test_load_enforces_the_primary_key(spark, tmp_path):
    """Departments that share an id but not a name, members of rejected and unknown ones, and an empty table."""
    specs = [quality.TableRules("dept", "id", [quality.not_null("id")], [UniqueKey("dept_id", ["id"])]),
             quality.TableRules("staff", "id", [quality.check("adult", F.col("age") >= 18)],
                                [UniqueKey("staff_id", ["id"]), UniqueKey("mail", ["mail"])],
                                [("dept", "dept", "id", "known_dept")]),
             quality.TableRules("badge", "id", [], [UniqueKey("badge_id", ["id"])])]
    tables = {
        "dept": spark.createDataFrame([(1, "x"), (1, "y"), (2, "z"), (2, "z"), (None, "n")], "id long, name string"),
        "staff": spark.createDataFrame([(1, 1, "a", 20), (2, 9, "b", 20), (3, 2, "b", 10), (4, 2, "b", 30), (5, None, "b", 30),
                                        (4, 2, "c", None), (6, 2, "a", 5)], "id long, dept long, mail string, age int"),
        "badge": spark.createDataFrame([], "id long, text string")}
    counts = integrity.validated_load(spark, tables, specs, str(tmp_path))
    assert {tuple(r) for r in counts.collect()} == {("dept", 5, 2, 3), ("staff", 7, 2, 5), ("badge", 0, 0, 0)}
    assert {r["id"] for r in spark.read.parquet(f"{tmp_path}/accepted/staff").collect()} == {1, 4}
    why = {(r["id"], r["mail"]): r["failed_rules"] for r in spark.read.parquet(f"{tmp_path}/quarantine/staff").collect()}
    assert why == {(2, "b"): ["known_dept"], (3, "b"): ["adult"], (5, "b"): ["mail"], (4, "c"): ["staff_id"], (6, "a"): ["adult"]}


def test_customers_with_one_id_and_two_tax_numbers(spark):
    rows = [(1, "A"), (1, "B"), (2, "B"), (3, "A"), (3, "A"), (4, None)]
    got = integrity.unique_customer_keys(spark.createDataFrame(rows, "customer_id long, tin string").coalesce(1)).collect()
    assert {tuple(r) for r in got} == {(1, True, 1, None), (2, True, 0, None), (3, False, 1, "tin"), (4, True, 0, None)}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_master_ids_equal_merging_one_by_one(spark, which, sf0001, odd):
    root = sf0001 if which == "sf0.001" else odd
    read = lambda name: pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    master, holders = {r["customer_id"]: r["customer_id"] for r in read("customers")}, {}
    for r in read("customers"):
        for value in {("tin", (r["tin"] or "").replace(" ", "")), ("email", (r["email"] or "").strip(" ").lower())}:
            if value[1]:
                a, b = sorted([master[r["customer_id"]], master[holders.setdefault(value, r["customer_id"])]])
                master = {c: a if m == b else m for c, m in master.items()}
    owned = Counter(master.get(r["customer_id"]) for r in read("accounts"))
    size = Counter(master.values())
    got = {tuple(r) for r in integrity.customer_master_ids(spark, root).collect()}
    assert got == {(c, m, size[m], owned[m]) for c, m in master.items()}
