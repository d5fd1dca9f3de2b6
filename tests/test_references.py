"""Deletes along foreign keys against a search through every set of requested rows."""

from __future__ import annotations

import os
import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kassa.operators.references import Reference, delete_records, reached
from kassa.plans import maintenance

# A clinic: rooms have a composite key, visits name a room and two people, staff have a chief.
KEYS = {"ward": ("ward",), "room": ("ward", "nr"), "staff": ("id",), "patient": ("id",), "visit": ("id",), "note": ("id",)}
REFERENCES = [
    Reference("room", ("ward",), "ward", cascade=True), Reference("staff", ("ward",), "ward"),
    Reference("staff", ("chief",), "staff"), Reference("visit", ("ward", "nr"), "room", cascade=True),
    Reference("visit", ("staff",), "staff"), Reference("visit", ("patient",), "patient", cascade=True),
    Reference("note", ("visit",), "visit", cascade=True), Reference("note", ("reply_to",), "note", cascade=True),
    Reference("note", ("author",), "staff"),
]
SCHEMAS = {"ward": "ward string, doomed boolean", "room": "ward string, nr int, doomed boolean",
           "staff": "id long, ward string, chief int, doomed boolean", "patient": "id long, doomed boolean",
           "visit": "id long, ward string, nr int, staff long, patient long, doomed boolean",
           "note": "id long, visit long, reply_to long, author long, doomed boolean"}


def clinic(seed):
    rng = random.Random(seed)
    some = lambda values: rng.choice([None, 99, *values])
    doom = lambda: rng.random() < 0.15
    wards = ["a", "b", "c"]
    return {
        "ward": [(w, doom()) for w in wards],
        "room": [(w, n, doom()) for w in wards for n in (1, 2)],
        "staff": [(i, rng.choice([None, *wards]), some(range(8)), rng.random() < 0.5) for i in range(8)],
        "patient": [(i, doom()) for i in range(4)],
        "visit": [(i, rng.choice([None, *wards]), rng.choice([1, 2, 3]), some(range(8)), some(range(4)), doom()) for i in range(8)],
        "note": [(i, some(range(8)), some(range(10)), some(range(8)), doom()) for i in range(10)],
    }


def serial_delete(tables):
    """The largest set of requested rows whose deletion leaves no reference to a deleted row."""
    rows = {}
    for name, records in tables.items():
        cols = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        for values in records:
            row = dict(zip(cols, values))
            rows[(name, *[str(row[k]) for k in KEYS[name]])] = row
    names = {r: [((ref.parent, *[str(row[c]) for c in ref.columns]), ref.cascade) for ref in REFERENCES
                 if ref.child == r[0] and None not in [row[c] for c in ref.columns]] for r, row in rows.items()}
    wanted = [r for r, row in rows.items() if row["doomed"]]

    def closure(start):
        gone = set(start)
        while more := {r for r in rows if r not in gone and any(p in gone and c for p, c in names[r])}:
            gone |= more
        return gone

    for size in range(len(wanted), -1, -1):
        for chosen in combinations(wanted, size):
            gone = closure(chosen)
            if not any(p in gone for r in rows if r not in gone for p, _ in names[r]):
                blockers = {w: sum(r not in gone and w in [p for p, _ in names[r]] for r in rows) for w in wanted if w not in gone}
                return set(rows), gone, blockers


@pytest.mark.parametrize("seed", range(6))
def test_mixed_deletes_equal_the_serial_model(spark, seed):
    tables = clinic(seed)
    frames = {name: spark.createDataFrame(rows + rows[:1], SCHEMAS[name]) for name, rows in tables.items()}  # one repeat each
    done = delete_records(frames, KEYS, REFERENCES, {name: F.col("doomed") for name in tables})
    everything, gone, blocked = serial_delete(tables)
    records = done.records.collect()
    assert {(r["table_name"], *r["key"]) for r in records if r["outcome"] == "deleted"} == gone
    assert {(r["table_name"], *r["key"]): r["n_blockers"] for r in records if r["outcome"] == "blocked"} == blocked
    left = {(n, *[str(r[k]) for k in KEYS[n]]) for n, df in done.tables.items() for r in df.collect()}
    assert left == everything - gone


def test_long_chains_and_empty_tables(spark):
    n = 3000
    staff = spark.range(n).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("chief"), (F.col("id") < n - 1).alias("doomed"))
    done = delete_records({"staff": staff}, {"staff": ("id",)}, [Reference("staff", ("chief",), "staff")], {"staff": F.col("doomed")})
    assert done.tables["staff"].count() == n  # the last one stays, and with it everybody above
    done = delete_records({"staff": staff}, {"staff": ("id",)}, [Reference("staff", ("chief",), "staff", cascade=True)],
                          {"staff": F.col("id") == 5})
    assert done.tables["staff"].count() == 5
    none = staff.filter("false")
    done = delete_records({"staff": none}, {"staff": ("id",)}, [Reference("staff", ("chief",), "staff")], {"staff": F.lit(True)})
    assert done.records.count() == 0 and done.tables["staff"].count() == 0


def test_reached_follows_circles(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (9, 1)], "source long, target long")
    start = spark.createDataFrame([(2,)], "record long")
    for patience in (0, 9):
        assert {r[0] for r in reached(start, links, patience).collect()} == {1, 2, 3, 4}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_retention_purge_equals_serial_model(spark, which, sf001, odd):
    root = sf001 if which == "sf0.01" else odd
    read = lambda name: pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()
    staff = {r["emp_id"]: r for r in read("staff")}
    projects, work = {r["project_id"]: r for r in read("projects")}, {r["assignment_id"]: r for r in read("assignments")}
    done = {p for p, r in projects.items() if r["status"] == "completed"}
    gone_work = {a for a, r in work.items() if r["project_id"] in done}
    going, named = {e for e, r in staff.items() if r["status"] == "Inactive"}, {}
    wanted = set(going)
    while True:
        named = {}
        for r in [r for a, r in work.items() if a not in gone_work] + [r | {"emp_id": r["manager_id"]} for e, r in staff.items() if e not in going]:
            named[r["emp_id"]] = named.get(r["emp_id"], 0) + 1
        if not going & set(named):
            break
        going -= set(named)
    want = {("projects", p, "deleted", 0) for p in done} | {("assignments", a, "deleted", 0) for a in gone_work}
    want |= {("staff", e, "deleted", 0) if e in going else ("staff", e, "blocked", named[e]) for e in wanted}
    assert {tuple(r) for r in maintenance.hr_retention_purge(spark, root).collect()} == want
