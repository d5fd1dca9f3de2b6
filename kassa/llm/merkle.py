"""A Merkle manifest of a corpus: one root over all documents, and a witness for each.

Every document becomes a leaf, a SHA-256 over all its fields.  The leaves of one
tree (one language, say) stand in the order of their ids.  Eight neighbours at a time
become the hash of their digests, level by level, until one is left, and
the roots of the trees become one root in the same way.  A witness holds what
stands left and right of a leaf's path on every level: with it anybody can
recompute the root from one document.

Witnesses grow while nodes are appended.  Tasks take aligned blocks of nodes and append
them in order.  A subtree that still waits for siblings carries the witness of each run of
leaves below it; once its siblings are complete, they are added to those witnesses.  The
roots of the blocks are then appended in the same way, by the same function, as
nodes of the next tree up, and so on.  No task ever holds more than a block.

Defined results: a null field is written as ``-``, so it differs from an empty one; a
null id comes first in its tree and a null tree first among the trees; rows that agree in
all fields have equal leaves, each with a witness of its own.  An empty table has no rows.
"""

from __future__ import annotations

import hashlib
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from kassa.llm.ordering import sum_before
from kassa.llm.storage import stored

FAN = 8
DEPTH = 4  # levels that one task builds, so that it holds 8^4 nodes

STEP = StructType([StructField("left", StringType()), StructField("right", StringType())])


def written(column: str | Column) -> Column:
    """A field as its length in UTF-8 bytes, a colon and its text; ``-`` for null."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.when(text.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 (hex) over the fields of a document."""
    return F.sha2(F.concat(*[written(f) for f in fields]), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


class Block:
    """The subtrees that appending nodes in order has left open, with the witnesses of what lies below."""

    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.open: list[list[tuple[str, list]]] = [[] for _ in range(depth + 1)]

    def append(self, level: int, digest: str, witnesses: list[list]) -> None:
        self.open[level].append((digest, witnesses))
        if level < self.depth and len(self.open[level]) == FAN:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Hash the open nodes of ``level``, each of which joins the witnesses below the others."""
        nodes, self.open[level] = self.open[level], []
        digests = [digest for digest, _ in nodes]
        for at, (_, witnesses) in enumerate(nodes):
            step = {"left": "".join(digests[:at]), "right": "".join(digests[at + 1:])}
            for witness in witnesses:
                witness.append(step)
        self.append(level + 1, hashlib.sha256("".join(digests).encode()).hexdigest(),
                    list(chain.from_iterable(witnesses for _, witnesses in nodes)))

    def finish(self, alone: bool) -> str:
        """The digest on top: of the whole tree if it is ``alone``, else always ``depth`` levels up."""
        for level in range(self.depth):
            last = alone and len(self.open[level]) == 1 and not any(self.open[level + 1:])
            if last:
                return self.open[level][0][0]
            if self.open[level]:
                self.complete(level)
        return self.open[self.depth][0][0]


def _append_block(nodes: pa.Table, depth: int) -> pa.Table:
    """One row for each run of eight nodes: the nodes, the witness they share, and the root of the block."""
    nodes = nodes.sort_by("position").combine_chunks().to_batches()[0]
    digests = nodes["digest"].to_pylist()
    block, starts = nodes["block"][0].as_py(), range(0, len(digests), FAN)
    witnesses: list[list] = [[] for _ in starts]
    growth = Block(depth)
    if block == 0 and len(digests) == 1:
        growth.append(0, digests[0], witnesses)
    else:
        for start, witness in zip(starts, witnesses):
            run = "".join(digests[start:start + FAN])
            growth.append(1, hashlib.sha256(run.encode()).hexdigest(), [witness])
    root = growth.finish(alone=block == 0)
    members = nodes.select([c for c in nodes.schema.names if c not in ("tree", "block")]).to_struct_array()
    runs = len(witnesses)
    step = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
    return pa.table({
        "tree": pa.array([nodes["tree"][0].as_py()] * runs, pa.string()), "block": pa.array([block] * runs, pa.int64()),
        "members": pa.ListArray.from_arrays(pa.array([*starts, len(digests)], pa.int32()), members),
        "steps": pa.array(witnesses, step), "top": pa.array([root] * runs, pa.string())})


def _witnessed(nodes: DataFrame, depth: int, whole: bool = False) -> DataFrame:
    """``nodes`` (tree, position, digest and more) with ``steps`` up to ``root``, and the ``subroot`` of their tree.

    ``whole`` marks the last tree, made of the roots of all others.
    """
    no_steps = F.array().cast(ArrayType(STEP))
    kept = StructType([StructField(f.name, f.dataType) for f in nodes.schema if f.name != "tree"])
    schema = StructType([StructField("tree", StringType()), StructField("block", LongType()),
                         StructField("members", ArrayType(kept)), StructField("steps", ArrayType(STEP)),
                         StructField("top", StringType())])
    blocks = nodes.withColumn("block", F.floor(F.col("position") / FAN ** depth)).groupBy("tree", "block")
    runs = stored(blocks.applyInArrow(lambda block: _append_block(block, depth), schema), "merkle_runs")
    tops = runs.groupBy("tree", "block").agg(F.first("top").alias("digest"))
    if not runs.filter("block > 0").isEmpty():
        above = _witnessed(tops.withColumnRenamed("block", "position"), depth, whole)
    elif not whole:
        trees = tops.select(F.lit("").alias("all"), "tree", "digest", F.lit(1).alias("one"))
        placed = sum_before(trees, "all", ["tree"], "one", "position")
        joined = placed.select(F.lit("").alias("tree"), "position", "digest", F.col("tree").alias("of"))
        roots = _witnessed(joined, depth, whole=True)
        above = roots.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("position"), "steps",
                             F.col("digest").alias("subroot"), "root")
    else:
        above = tops.select("tree", F.col("block").alias("position"), no_steps.alias("steps"),
                            F.col("digest").alias("subroot"), F.col("digest").alias("root"))
    above = above.select("tree", F.col("position").alias("block"), F.col("steps").alias("steps_above"), "subroot", "root")
    single = runs.join(above, ["tree", "block"]).select("*", F.posexplode("members").alias("at", "node"))
    beside = F.struct(F.array_join(F.slice("members.digest", F.lit(1), F.col("at")), "").alias("left"),
                      F.array_join(F.slice("members.digest", F.col("at") + 2, F.lit(FAN)), "").alias("right"))
    own = F.when(F.col("node.digest") == F.col("top"), no_steps).otherwise(F.array(beside))
    return single.select("tree", "node.*", F.concat(own, "steps", "steps_above").alias("steps"), "subroot", "root")


def manifest(leaves: DataFrame, tree_column: str, id_column: str, leaf_column: str = "leaf",
             depth: int = DEPTH) -> DataFrame:
    """``leaves`` with the witness ``steps`` of each, the ``subroot`` of its tree and the common ``root``.

    Pass narrow rows, digests instead of texts: all columns travel with the leaves.
    """
    row = F.struct(*[leaves[c] for c in leaves.columns]).alias("row")
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit("")).alias("tree")
    nodes = leaves.select(row, tree, F.col(id_column).alias("id"), F.col(leaf_column).alias("digest"), F.lit(1).alias("one"))
    placed = sum_before(nodes, "tree", ["id", "digest"], "one", "position").select("tree", "position", "digest", "row")
    return _witnessed(placed, depth).select("row.*", "steps", "subroot", "root")
