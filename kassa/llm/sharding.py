"""Shards of nearly equal bytes whose documents resemble each other: a k-d tree over metadata.

Every node of the tree is cut at the weighted median of its widest dimension,
bytes being the weight, until each leaf holds its share of the bytes.  The
dimensions are read off the text, so equal texts have equal coordinates; with the
text's hash next in the order, a cut parts at most one group of copies.

Defined results: a null text weighs one byte, like an empty one; null ids
are ordered first; repeated rows are separate rows; with fewer documents than
shards some shards stay empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.ordering import sum_before
from kassa.llm.storage import stored


def text_dimensions(text: Column) -> dict[str, Column]:
    """Length on a log scale, bytes per character (which tells scripts apart), and lines per kilobyte."""
    size = F.octet_length(text)
    breaks = size - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return {
        "length": F.log2(size + 1.0),
        "script": size / F.greatest(F.length(text), F.lit(1)),
        "lines": F.log2(1 + 1000.0 * breaks / (size + 1)),
    }


def kd_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot`` from 0 within the shard."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    dims = text_dimensions(text)
    rows = stored(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
        *[value.cast("double").alias(name) for name, value in dims.items()]), "coordinates")

    def spans(df: DataFrame) -> dict:
        ranges = [F.max(d) - F.min(d) for d in dims]
        found = df.groupBy("node").agg(F.sum("size"), *ranges).collect()  # a row per node, at most one per shard
        return {r[0]: (r[1], r[2:]) for r in found}

    # A node is known by its first shard; `leaves` says how many shards it still holds.
    rows, leaves, scale = rows.withColumn("node", F.lit(0)), {0: shards}, None
    while max(leaves.values()) > 1:
        stats = spans(rows)
        if not stats:
            break
        scale = scale or [span or 1.0 for span in stats[0][1]]
        along, limit, to = F.lit(0.0), F.lit(None).cast("double"), F.col("node")
        for node, (size, widths) in stats.items():
            here, left = F.col("node") == node, leaves[node] // 2
            widest = max(range(len(scale)), key=lambda i: widths[i] / scale[i])
            along = F.when(here, F.col(list(dims)[widest])).otherwise(along)
            if left:
                limit = F.when(here, F.lit(size * left / leaves[node])).otherwise(limit)
                to = F.when(here, F.lit(node + left)).otherwise(to)
        rows = sum_before(rows.withColumn("along", along), "node", ["along", "text_hash", "id"], "size", "before")
        beyond = F.col("before") + F.col("size") / 2 > limit
        rows = rows.withColumn("node", F.when(beyond, to).otherwise(F.col("node"))).drop("along", "before")
        leaves = {part: n for node, k in leaves.items() for part, n in
                  ([(node, k // 2), (node + k // 2, k - k // 2)] if k > 1 else [(node, k)])}
    placed = sum_before(rows.withColumn("one", F.lit(1)), "node", ["text_hash", "id"], "one", "slot")
    return placed.select(F.col("id").alias(id_column), "size", "text_crc32", F.col("node").alias("shard"),
                         F.col("slot").cast("long").alias("slot"))
