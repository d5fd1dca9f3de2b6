"""Near duplicates: all documents whose word n-gram sets have a given Jaccard similarity.

The overlaps of all documents are the product of the document by n-gram matrix
with its transpose.  Only blocks of it that can hold a similar pair are computed:

1.  Documents with equal sets are one node, however many they are.
2.  Two sets can only be similar if their rarest few n-grams, the number following from
    the set's size, have one in common.  Nodes of similar size that share such an n-gram are put
    in one cluster; no pairs are written for that.
3.  The clusters' rows of the matrix are multiplied block by block.  Overlap counts
    below the bound that the two sizes set are discarded; of the rest, a spanning
    forest of each block is returned.  A cluster too large for a block is cut into pieces, and
    every two pieces meet in a block.

No similar pair is missed, and what is returned is a class for every document.

Defined results: words are lower-cased runs without white space; a text with
fewer words than ``n`` has its whole word sequence as its only n-gram; null, empty and blank
texts have none and resemble nothing; repeated rows have equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.components import connected_components
from kassa.llm.storage import stored
from kassa.llm.text import slices, spaced_words, word_hashes

PIECE = 256  # nodes of a cluster in one side of a block
_STEP = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    table, factors = spaced_words(), np.cumprod(np.resize(_STEP, n + 1))
    for _, _, data, offsets in slices(texts):
        words = word_hashes(data, offsets, table)
        first = 0
        for count in words.per_row:
            mine = words.hashes[first:first + count, 0]
            first += count
            size = min(n, int(count))
            if not size:
                yield mine
                continue
            grams = np.full(count - size + 1, factors[size])
            for k in range(size):
                grams = grams + mine[k:count - size + 1 + k] * factors[k]
            grams ^= grams >> np.uint64(31)
            yield np.unique(grams * _STEP[3])


def _node(grams: np.ndarray) -> int:
    """One number for a set, equal for equal sets; 0 for the empty one."""
    with np.errstate(over="ignore"):
        mixed = (grams ^ (grams >> np.uint64(33))) * _STEP[1]
        return int((mixed.sum(dtype=np.uint64) + np.uint64(len(grams))).astype(np.int64)) if len(grams) else 0


def _prefix_size(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Two similar sets share one of so many n-grams, whatever order picks them."""
    return size + (-size * percent // 100) + 1


def _describe(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """(id, node, size, counted, more): every document's node and the n-grams that can lead to similar ones.

    The order in which n-grams are picked begins with those whose hash falls into a fixed share of all
    hashes, large enough to hold a set's whole prefix; only these need counting.  Short sets may need ``more``.
    """
    share = np.uint64(min(1.0, 2.5 * (100 - percent) / 100) * float(1 << 32))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, counted, more = [], [], [], []
            for grams in ngram_sets(batch["text"], n):
                inside = (grams & np.uint64(0xFFFFFFFF)) < share
                few = _prefix_size(len(grams), percent) - int(inside.sum()) if len(grams) else 0
                nodes.append(_node(grams))
                sizes.append(len(grams))
                counted.append(grams[inside].view(np.int64))
                more.append(grams[~inside][:max(few, 0)].view(np.int64))
            grams_type = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), pa.array(counted, grams_type),
                 pa.array(more, grams_type)], ["id", "node", "size", "counted", "more"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        describe, f"id {id_type}, node long, size long, counted array<long>, more array<long>")


def _runs(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.empty(0, np.int64)


def _shared(columns: DataFrame) -> DataFrame:
    """(gram, node, nodes) where ``nodes``, two or more, have the n-gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by n-gram and node; an n-gram's rows may run on into the next batch.
        kept_grams, kept_nodes = np.empty(0, np.int64), np.empty(0, np.int64)

        def told(grams: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
            starts = _runs(grams)
            sizes = np.diff(np.append(starts, len(grams)))
            often = np.repeat(sizes, sizes)
            return pa.RecordBatch.from_arrays([pa.array(c[often > 1]) for c in (grams, nodes, often)],
                                              ["gram", "node", "nodes"])

        for batch in batches:
            grams = np.concatenate([kept_grams, batch["gram"].to_numpy()])
            nodes = np.concatenate([kept_nodes, batch["node"].to_numpy()])
            new = np.ones(len(grams), bool)  # copies of a document have the same node
            new[1:] = (grams[1:] != grams[:-1]) | (nodes[1:] != nodes[:-1])
            grams, nodes = grams[new], nodes[new]
            last = _runs(grams)[-1] if len(grams) else 0
            yield told(grams[:last], nodes[:last])
            kept_grams, kept_nodes = grams[last:], nodes[last:]
        yield told(kept_grams, kept_nodes)

    ordered = columns.repartition("gram").sortWithinPartitions("gram", "node")
    return ordered.mapInArrow(count, "gram long, node long, nodes long")


def _clusters(described: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """(node, root): nodes that might be similar to others, by cluster."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by n-gram and size.  Each node is linked to the first of its run; a run
        # ends where the n-gram changes or sizes jump too far for any pair across to be similar.
        gram = head = size = None
        for batch in batches:
            if not len(batch):
                continue
            grams, sizes, ids = (batch[c].to_numpy() for c in ("gram", "size", "node"))
            fresh = np.ones(len(grams), bool)
            fresh[1:] = (grams[1:] != grams[:-1]) | (sizes[:-1] * 100 < sizes[1:] * percent)
            fresh[0] = gram != grams[0] or size * 100 < sizes[0] * percent
            heads = np.maximum.accumulate(np.where(fresh, np.arange(len(grams)), -1))
            first = np.where(heads >= 0, ids[heads], head if head is not None else 0)
            gram, size, head = grams[-1], sizes[-1], first[-1]
            links = np.unique(np.stack([ids, first], axis=1)[ids != first], axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])

    shared = stored(_shared(described.select(F.explode("counted").alias("gram"), "node")), "shared_ngrams")
    # N-grams of a single node come first in a set's prefix and lead nowhere; the rarest others fill what is left.
    single = F.col("counted") - F.count(F.lit(1)).over(Window.partitionBy("node"))
    rarest = F.row_number().over(Window.partitionBy("node").orderBy("nodes", "gram"))
    prefix = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    picked = shared.join(nodes.select("node", "size", "counted"), "node").withColumns(
        {"rarest": rarest, "open": prefix - single}).filter("rarest <= open").select("gram", "size", "node")
    others = nodes.select(F.explode("more").alias("gram"), "size", "node")
    columns = picked.union(others).repartition("gram").sortWithinPartitions("gram", "size", "node")
    return connected_components(columns.mapInArrow(link, "a long, b long"))


def _similar(grams: list[np.ndarray], percent: int) -> list[int]:
    """For each set of a block, the first set of its component under similarity."""
    sizes = np.array([len(g) for g in grams])
    _, column, seen = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(grams)), sizes)
    shared = seen[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    overlap = np.zeros((len(grams), len(grams)), np.float32)
    order = column.argsort(kind="stable")
    row, column = row[order], column[order]
    columns = int(column[-1]) + 1 if len(column) else 0
    for first in range(0, columns, 4096):
        span = slice(*np.searchsorted(column, [first, first + 4096]))
        part = np.zeros((len(grams), min(4096, columns - first)), np.float32)
        part[row[span], column[span] - first] = 1
        overlap += part @ part.T
    total = sizes[:, None] + sizes[None, :]
    linked = overlap * (100 + percent) >= total * percent
    root = np.arange(len(grams))
    while True:
        near = np.where(linked, root[None, :], len(grams)).min(axis=1)
        near = np.minimum(near, root)[np.minimum(near, root)]
        if (near == root).all():
            return root.tolist()
        root = near


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable over similar pairs."""
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    sets = _describe(texts, n, percent)
    described = stored(sets.withColumn("counted", F.size("counted")), "ngram_nodes")
    nodes = described.filter("size > 0").groupBy("node").agg(
        F.first("size").alias("size"), F.first("counted").alias("counted"), F.first("more").alias("more"), F.min("id").alias("id"))
    clusters = _clusters(sets, nodes, percent)

    # Small clusters share blocks; each two pieces of a large one get a block of their own.
    sizes = clusters.groupBy("root").agg(F.count(F.lit(1)).alias("members"))
    pieces = F.ceil(F.col("members") / PIECE).cast("int")
    bins = F.lit(int(clusters.count() // PIECE) + 1)
    mine = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    others = F.array_except(F.sequence(F.lit(0), F.col("pieces") - 1), F.array(mine))
    pair = F.transform(others, lambda k: F.concat_ws(
        "-", F.col("root").cast("string"), F.least(k, mine).cast("string"), F.greatest(k, mine).cast("string")))
    block = F.when(F.col("pieces") == 1, F.array(F.pmod(F.xxhash64("root"), bins).cast("string"))).otherwise(pair)
    placed = clusters.join(sizes.withColumn("pieces", pieces), "root").select("node", "root", F.explode(block).alias("block"))
    chosen = nodes.select("node", "id")
    rows = texts.join(placed.join(chosen, "node"), "id").select("block", "root", "node", "text")

    def compare(table: pa.Table) -> pa.Table:
        _, once = np.unique(table["node"].to_numpy(), return_index=True)  # ids may repeat in the documents
        ids, clusters = (table[c].to_numpy()[once] for c in ("node", "root"))
        grams = list(ngram_sets(table["text"].combine_chunks().take(pa.array(once)), n))
        order = clusters.argsort(kind="stable")
        roots = np.empty_like(ids)
        for members in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            roots[members] = ids[members][_similar([grams[i] for i in members], percent)]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    links = rows.groupBy("block").applyInArrow(compare, "a long, b long")
    classes = connected_components(links)
    joined = described.select("id", "node", "size").join(classes, "node", "left").withColumn(
        "class", F.coalesce("root", "node"))
    smallest = joined.filter("size > 0").groupBy("class").agg(F.min("id").alias("component_id"))
    return joined.join(smallest, "class", "left").select(
        F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each class, that of its smallest id, all columns unchanged.

    Rows without words resemble nothing and all stay; of rows with the same id and class, one stays.
    """
    numbered = stored(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
                                  F.monotonically_increasing_id().alias("row")), "numbered")
    classes = near_duplicates(numbered.select("row", F.col(f"doc.`{text_column}`").alias("text")), n, percent, "row", "text")
    first = F.min(F.struct(F.col(f"doc.`{id_column}`").isNull(), F.col(f"doc.`{id_column}`"), "row")).alias("first")
    ids = numbered.select("row", F.struct(F.col(f"doc.`{id_column}`").alias(id_column)).alias("doc"))
    kept = ids.join(classes, "row").groupBy("component_id").agg(first).select(F.col("first.row").alias("row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")
