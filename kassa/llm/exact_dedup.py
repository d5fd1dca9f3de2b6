"""Exact duplicates, with the most frequent texts taken out before the shuffle.

Texts are equal when they agree in everything but white space.  Each document
is reduced to a SHA-256 digest.  A Misra-Gries summary with a fixed number of
slots finds every digest held by more than one in ``slots + 1`` of the rows;
their groups are then counted exactly, and the at most ``slots`` results are
broadcast, so the rows of a huge group are settled where they are.  All other
digests go through an ordinary shuffle, where no group is large.

Defined results: null, empty and blank texts are equal to each other; the
original with the most characters stays, then the smallest id, null ids last;
of rows repeated with the same id, exactly one stays.  Columns beyond the id and
the text are kept by :func:`drop_copies` and ignored by :func:`duplicate_groups`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.storage import stored
from kassa.llm.text import WHITE_PATTERN

SLOTS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 of the text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_PATTERN, ""), 256)


def frequent_values(df: DataFrame, column: str, slots: int = SLOTS) -> DataFrame:
    """At most ``slots`` values of ``column``, among them all that more than rows/(slots+1) rows hold."""

    def summarise(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: Counter = Counter()
        for frame in frames:
            kept.update(frame[column].value_counts().to_dict())
            if len(kept) > slots:
                least = sorted(kept.values(), reverse=True)[slots]
                kept = Counter({value: n - least for value, n in kept.items() if n > least})
        if kept:
            yield pd.DataFrame({column: list(kept), "n": list(kept.values())})

    partial = df.select(column).mapInPandas(summarise, f"{column} string, n long")
    merged = partial.groupBy(column).agg(F.sum("n").alias("n"))
    return merged.orderBy(F.desc("n"), column).limit(slots).select(column)


def _groups(prints: DataFrame) -> DataFrame:
    best = F.min(F.struct(-F.col("n_chars"), F.col("id").isNull(), F.col("id"), F.col("row"))).alias("best")
    return prints.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("group_size"), best)


def _settle(prints: DataFrame, slots: int) -> DataFrame:
    """``prints`` (row, id, text_sha256, n_chars) with the size and the best row of each one's group."""
    frequent = F.broadcast(frequent_values(prints, "text_sha256", slots))
    large = stored(_groups(prints.join(frequent, "text_sha256")), "large_groups")
    marked = prints.join(F.broadcast(large), "text_sha256", "left")
    rest = marked.filter(F.col("best").isNull()).drop("group_size", "best")
    return marked.filter(F.col("best").isNotNull()).unionByName(rest.join(_groups(rest), "text_sha256"))


def _prints(docs: DataFrame, row: Column, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return stored(docs.select(row.alias("row"), F.col(id_column).alias("id"), text_digest(text).alias("text_sha256"),
                              F.length(text).alias("n_chars")), "text_digests")


def duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     slots: int = SLOTS) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    settled = _settle(_prints(docs, F.monotonically_increasing_id(), id_column, text_column), slots)
    return settled.select(F.col("id").alias(id_column), F.col("best.id").alias("keep_id"), "group_size",
                          (F.col("row") == F.col("best.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                slots: int = SLOTS) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    numbered = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "numbered")
    prints = _prints(numbered.select("row", f"doc.`{id_column}`", f"doc.`{text_column}`"), F.col("row"),
                     id_column, text_column)
    dropped = _settle(prints, slots).filter(F.col("row") != F.col("best.row")).select("row")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
