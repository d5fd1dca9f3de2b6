"""Data-quality rules: split a batch into accepted rows and rejected rows with reasons.

Parquet tables enforce no CHECK, NOT NULL, UNIQUE or FOREIGN KEY rule, so
each rule is a column expression evaluated in one pass:

* a *check* rejects only when its predicate is false; unknown passes;
* a *not-null* rule rejects nulls;
* a *reference* rule rejects a non-null key missing from the accepted
  parent keys (a semi-join flag, not a per-row lookup);
* *unique keys* are enforced in a given order, first row wins
  (:mod:`kassa.operators.uniqueness`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.operators.uniqueness import UniqueKey, key_conflicts
from kassa.session import checkpointed
from kassa.sources.sinks import write_table


@dataclass
class Rule:
    """A named rule; ``broken`` is true when the row violates it."""
    name: str
    broken: Column


def check(name: str, predicate: Column) -> Rule:
    """A CHECK rule: rejects only rows where ``predicate`` is false."""
    return Rule(name, F.coalesce(~predicate, F.lit(False)))


def not_null(col: str, name: str | None = None) -> Rule:
    return Rule(name or f"{col}_not_null", F.col(col).isNull())


def max_length(col: str, n: int, name: str | None = None) -> Rule:
    return check(name or f"{col}_length", F.length(col) <= n)


def exact_length(col: str, n: int, name: str | None = None) -> Rule:
    return check(name or f"{col}_length", F.length(col) == n)


def allowed(col: str, values: list, name: str | None = None) -> Rule:
    return check(name or f"{col}_allowed", F.col(col).isin(*values))


def failed_rules(rules: list[Rule]) -> Column:
    """Ascending array of the names of broken rules (empty when none)."""
    names = F.array(*[F.when(r.broken, F.lit(r.name)) for r in rules]) if rules else F.array().cast("array<string>")
    return F.array_sort(F.filter(names, lambda x: x.isNotNull()))


def check_rules(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``failed_rules`` and ``accepted`` in a single pass."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn(
        "accepted", F.size("failed_rules") == 0)


def reference_flag(df: DataFrame, col: str, parent_keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``col`` is non-null and missing from ``parent_keys`` (one column)."""
    keys = parent_keys.select(F.col(parent_keys.columns[0]).alias(f"_{flag}")).distinct().withColumn(
        f"_{flag}_hit", F.lit(True))
    joined = df.join(keys, df[col] == keys[f"_{flag}"], "left")
    return joined.withColumn(flag, F.col(col).isNotNull() & F.col(f"_{flag}_hit").isNull()).drop(
        f"_{flag}", f"_{flag}_hit")


@dataclass
class TableRules:
    """Everything needed to load one table under its declared rules."""
    name: str
    order: str
    rules: list[Rule] = field(default_factory=list)
    keys: list[UniqueKey] = field(default_factory=list)
    # (column, parent table, parent key column, rule name)
    references: list[tuple[str, str, str, str]] = field(default_factory=list)


def load_under_rules(df: DataFrame, spec: TableRules, parents: dict[str, DataFrame], folder: str) -> None:
    """Store the rows of one table that keep all of its rules, and quarantine the others with ``failed_rules``.

    ``parents`` are the accepted rows of the tables it refers to, so rows whose parent was rejected fail
    too.  The rows are stored once with a number.  All rules are then judged on the columns they need, and only
    the numbers of rejected rows meet the whole rows again.
    """
    spark = df.sparkSession
    write_table(df.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/received/{spec.name}")
    received = spark.read.parquet(f"{folder}/received/{spec.name}")
    judged, rules = received, list(spec.rules)
    for column, parent, parent_key, name in spec.references:
        judged = reference_flag(judged, column, parents[parent].select(parent_key), f"_ref_{name}")
        rules.append(Rule(name, F.col(f"_ref_{name}")))
    needed = {spec.order, *(c for key in spec.keys for c in key.cols)}
    judged = checkpointed(judged.select("_row", *sorted(needed), failed_rules(rules).alias("failed_rules")))
    conflicts = key_conflicts(judged.filter(F.size("failed_rules") == 0), spec.keys, spec.order, "_row")
    rejected = checkpointed(judged.filter(F.size("failed_rules") > 0).select("_row", "failed_rules").unionByName(
        conflicts.withColumnRenamed("failed_keys", "failed_rules")))
    write_table(received.join(rejected, "_row", "left_anti").drop("_row"), f"{folder}/accepted/{spec.name}")
    write_table(received.join(rejected, "_row").drop("_row"), f"{folder}/quarantine/{spec.name}")
