"""Nearest neighbours by inner product, over a neighbour graph grown by NN-descent.

The graph starts from exact neighbours within small blocks of vectors that lie on the
same side of some random planes.  Then each vector introduces its neighbours to one another: two
neighbours of one vector are likely to be neighbours themselves.  Those joins of neighbours of
neighbours repeat until hardly any list improves; two that have met before don't meet again.  A
query walks the graph greedily: the best vectors found so far bring in their neighbours, until
none of the best is left to ask.

A node introduces only its ``INTRODUCED`` nearest.  As lists only improve, whoever enters below
them never rises into them, so nobody is passed over for good.

Vectors travel once per block of nearby hosts or queries, so a block is what one task holds: about
``HOSTS`` hosts or ``ASKERS`` queries, at most twice as many, with the vectors they lead to.  Blocks of hosts are so small that
the vectors sent grow with the nodes, not with nodes times blocks: at most ``2 * INTRODUCED`` for each node.

Equal vectors are one node of the graph, however many they are, and come back one by one in
the results, smallest ids first.

Defined results: vectors that are null, zero, of another length than most, or
hold a null or non-finite component take no part, neither as queries nor as candidates; rows that repeat
an id are rows of their own; ties in score go to the smaller id; a query's own row is never among its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.storage import stored

DEGREE = 32
BLOCK = 2048
ASKERS = 512
PLANTINGS = 3
HOSTS = 256
INTRODUCED = 12  # of a node's nearest neighbours, and of the nodes it is nearest to
ASKED_AT_ONCE = 32
STILL = 0.02  # share of improved neighbours at which the graph is finished
EDGE = "a long, b long, score float"
FOUND = "block long, part long, query long, node long, score float, asked boolean"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float32) if len(column) else np.empty((0, 0), np.float32)


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str, is_query: Column) -> DataFrame:
    """(id, vector as doubles, is_query) of the rows that can take part."""
    vector = F.col(vector_column).cast("array<double>")
    sound = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sized = rows.select(F.col(id_column).alias("id"), vector.alias("vector"), is_query.alias("is_query")).filter(
        F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
    usual = sized.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sized.filter(F.size("vector") == (usual["n"] if usual else 0))


def _dealt(nodes: DataFrame, count: int, width: int, size: int, seed: int) -> DataFrame:
    """Add ``block`` and ``part``, about ``size`` nodes each: blocks are cut by random planes, crowded ones at random."""
    planes = np.random.default_rng(seed).normal(size=(max(0, int(np.ceil(np.log2(max(count, 1) / size)))), width))

    def side(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = _matrix(batch["vector"]) @ planes.T > 0 if len(batch) and len(planes) else np.zeros((len(batch), 1))
            yield batch.append_column("block", pa.array((sides @ (1 << np.arange(sides.shape[1]))).astype(np.int64)))

    dealt = stored(nodes.select("node", "vector").mapInArrow(side, "node long, vector array<float>, block long"), "blocks")
    crowds = dealt.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / (2 * size)).alias("parts"))
    return dealt.join(crowds, "block").withColumn("part", F.pmod(F.xxhash64("node", F.lit(seed)), F.col("parts"))).drop("parts")


def _exact_in_block(degree: int):
    def compare(table: pa.Table) -> pa.Table:
        ids, vectors = table["node"].to_numpy(), _matrix(table["vector"])
        k = min(degree, len(ids) - 1)
        a, b, score = [], [], []
        for start in range(0, len(ids) if k > 0 else 0, 1024):
            scores = vectors[start:start + 1024] @ vectors.T
            here = np.arange(len(scores))
            scores[here, here + start] = -np.inf
            best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            a.append(np.repeat(ids[start:start + 1024], k))
            b.append(ids[best].ravel())
            score.append(np.take_along_axis(scores, best, 1).ravel())
        return _edges(*(np.concatenate(x) if x else np.empty(0) for x in (a, b, score)))
    return compare


def _edges(a: np.ndarray, b: np.ndarray, score: np.ndarray) -> pa.Table:
    return pa.table({"a": a.astype(np.int64), "b": b.astype(np.int64), "score": score.astype(np.float32)})


def _best(edges: DataFrame, degree: int) -> DataFrame:
    """The ``degree`` best neighbours ``b`` of every ``a``; a pair is new only if all its edges are."""
    order = Window.partitionBy("a").orderBy(F.desc("score"), "b")
    once = edges.groupBy("a", "b").agg(F.max("score").alias("score"), F.min("new").alias("new"))
    return once.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= degree).drop("place")


def _beside(hosts: DataFrame, guests: DataFrame):
    """The rows of each (block, part) of both tables together; ``guests`` is derived from ``hosts``."""
    renamed = guests.withColumns({"its_block": F.col("block") + 0, "its_part": F.col("part") + 0}).drop("block", "part")
    return hosts.groupBy("block", "part").cogroup(renamed.groupBy("its_block", "its_part"))


def _introduced(level: DataFrame, homes: DataFrame, graph: DataFrame, degree: int) -> DataFrame:
    """Pairs of neighbours of one node, not both old to it, that beat the worst neighbour of the first of the two."""
    worst = graph.groupBy(F.col("a").alias("b")).agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n")).select(
        "b", F.when(F.col("n") == degree, F.col("worst")).otherwise(float("-inf")).cast("float").alias("worst"))
    back = _best(graph.select(F.col("b").alias("a"), F.col("a").alias("b"), "score", "new"), INTRODUCED)
    parties = _best(graph, INTRODUCED).union(back).groupBy("a", "b").agg(F.min("new").alias("new")).groupBy("a").agg(
        F.collect_list("b").alias("ids"), F.collect_list("new").alias("new")).filter(F.exists("new", lambda new: new))
    parties = stored(parties.join(homes, parties["a"] == homes["node"]).select("block", "part", "ids", "new"), "parties")
    guests = parties.select("block", "part", F.explode("ids").alias("b")).distinct().join(
        level.join(worst, level["node"] == worst["b"]).select("b", "vector", "worst"), "b")

    def meet(hosts: pa.Table, guests: pa.Table) -> pa.Table:
        ids = guests["b"].to_numpy()
        order = np.argsort(ids)
        ids, worst, vectors = ids[order], guests["worst"].to_numpy()[order], _matrix(guests["vector"])[order]
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.float32))]
        for chunk in hosts.select(["ids", "new"]).to_batches():
            for party, new in zip(chunk["ids"], chunk["new"]):
                at, new = np.searchsorted(ids, party.values.to_numpy()), new.values.to_numpy(zero_copy_only=False)
                scores = vectors[at] @ vectors[at].T
                good = (scores > worst[at][:, None]) & (new[:, None] | new)
                np.fill_diagonal(good, False)
                a, b = np.nonzero(good)
                found.append((at[a], at[b], scores[a, b]))
        a, b, score = map(np.concatenate, zip(*found))
        _, once = np.unique(a * len(ids) + b, return_index=True)
        once = once[np.lexsort((-score[once], a[once]))]
        a, b, score = a[once], b[once], score[once]
        kept = np.arange(len(a)) - np.searchsorted(a, a) < degree
        return _edges(ids[a[kept]], ids[b[kept]], score[kept])

    return _beside(parties, guests).applyInArrow(meet, EDGE)


def neighbour_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """(a, b, score): about ``degree`` nearest neighbours of every node of (node, vector).

    Nearness is the inner product after each vector got one more component that
    brings all to the same length, which makes it mutual.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    count, longest, width = nodes.agg(F.count(F.lit(1)), F.max(length), F.max(F.size("vector"))).first()
    if not count:
        return nodes.sparkSession.createDataFrame([], EDGE)
    more = F.sqrt(F.greatest(F.lit(0.0), F.lit(longest * longest) - length * length))
    level = stored(nodes.select("node", F.concat("vector", F.array(more)).cast("array<float>").alias("vector")), "level")
    homes, planted = stored(_dealt(level, count, width + 1, HOSTS, PLANTINGS).select("node", "block", "part"), "homes"), None
    for seed in range(PLANTINGS):
        dealt = _dealt(level, count, width + 1, BLOCK, seed)
        found = dealt.groupBy("block", "part").applyInArrow(_exact_in_block(degree), EDGE)
        planted = found if planted is None else planted.union(found)
    graph = stored(_best(planted.withColumn("new", F.lit(True)), degree), "graph")
    while True:
        met = _introduced(level, homes, graph, degree).withColumn("new", F.lit(True))
        graph = stored(_best(graph.withColumn("new", F.lit(False)).union(met), degree), "graph")
        if graph.filter("new").count() <= STILL * degree * count:
            return graph.drop("new")


def _walk(beam: int):
    """One step of a block of queries: the nodes in ``next`` are scored, and each query keeps its ``beam`` best."""
    def step(found: pa.Table, fetched: pa.Table) -> pa.Table:
        ids = fetched["node"].to_numpy()
        order = np.argsort(ids)
        ids, vectors = ids[order], _matrix(fetched["vector"])[order]
        place = np.argsort(found["query"].to_numpy(), kind="stable")
        found = found.take(pa.array(place)).combine_chunks()
        queries, starts = np.unique(found["query"].to_numpy(), return_index=True)
        out = []
        for query, start, end in zip(queries, starts, [*starts[1:], len(found)]):
            mine = found.slice(start, end - start)
            known, scores = mine["node"].to_numpy(), mine["score"].to_numpy()
            nexts = mine["next"].combine_chunks()
            asked = mine["asked"].to_numpy() | nexts.is_valid().to_numpy(zero_copy_only=False)
            new = np.setdiff1d(nexts.flatten().to_numpy(), known)
            if len(new):
                target = vectors[np.searchsorted(ids, query)]
                # Summed row by row, a pair has the same score in every step, so a node that fell out never returns.
                scores = np.concatenate([scores, (vectors[np.searchsorted(ids, new)] * target).sum(axis=1)])
                known, asked = np.concatenate([known, new]), np.concatenate([asked, np.zeros(len(new), bool)])
            best = np.lexsort((known, -scores))[:beam]
            out.append((np.full(len(best), query), known[best], scores[best], asked[best]))
        query, node, score, asked = map(np.concatenate, zip(*out))
        where = [pa.array(np.full(len(query), found[c][0].as_py())) for c in ("block", "part")]
        return pa.table([*where, query, node, score.astype(np.float32), asked],
                        names=["block", "part", "query", "node", "score", "asked"])
    return step


def search(nodes: DataFrame, graph: DataFrame, starts: DataFrame, beam: int) -> DataFrame:
    """(query, node): the ``beam`` best nodes found from each node of ``starts``, itself included, for its own vector."""
    count, width = starts.count(), nodes.agg(F.max(F.size("vector"))).first()[0] or 0
    vectors = stored(nodes.select("node", F.col("vector").cast("array<float>").alias("vector")), "searched")
    lists = stored(graph.groupBy(F.col("a").alias("node")).agg(F.collect_list("b").alias("next")), "lists")
    found = _dealt(vectors.join(starts, "node", "left_semi"), count, width, ASKERS, PLANTINGS)
    found = stored(found.select("block", "part", F.col("node").alias("query"), "node", F.lit(float("inf")).cast("float").alias(
        "score"), F.lit(False).alias("asked")), "found")
    turn = Window.partitionBy("query").orderBy("asked", F.desc("score"), "node")
    while found.filter("not asked").limit(1).count():
        asking = found.withColumn("turn", F.row_number().over(turn)).withColumn(
            "key", F.when(~F.col("asked") & (F.col("turn") <= ASKED_AT_ONCE), F.col("node")))
        told = asking.join(lists.withColumnRenamed("node", "key"), "key", "left").select(
            "block", "part", "query", "node", "score", "asked",
            F.when(F.col("key").isNotNull(), F.coalesce("next", F.array().cast("array<long>"))).alias("next"))
        told = stored(told, "told")
        wanted = told.select("block", "part", F.explode("next").alias("node")).union(
            told.select("block", "part", "query")).distinct().join(vectors, "node")
        found = stored(_beside(told, wanted).applyInArrow(_walk(beam), FOUND), "found")
    return found.select("query", "node")


def _inner(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding",
            degree: int = DEGREE, beam: int = 160) -> DataFrame:
    """The ``k`` nearest rows of each row that ``is_query`` marks: query_id, rank from 1, id and score."""
    vectors = usable_vectors(rows, id_column, vector_column, is_query)
    printed = stored(vectors.withColumns({"row": F.monotonically_increasing_id(), "print": F.xxhash64("vector")}), "vectors")
    # A query needs no more than k + 1 rows of one vector, its own among them.
    same = Window.partitionBy("print").orderBy("id", "row")
    copies = printed.select("id", "row", "print").withColumn("place", F.row_number().over(same)).filter(F.col("place") <= k + 1)
    heads = copies.filter("place = 1").select("print", F.col("row").alias("node"))
    copies = stored(copies.join(heads, "print").select("node", "id", "row"), "copies")
    nodes = stored(printed.join(heads, printed["row"] == heads["node"]).select("node", "vector"), "nodes")
    graph = neighbour_graph(nodes, degree)
    queries = stored(printed.filter("is_query").join(heads, "print").select("node", F.col("id").alias("query_id"),
                                                                            F.col("row").alias("own")), "queries")
    found = search(nodes, graph, queries.select("node").distinct(), max(beam, k + 1))
    targets = nodes.select(F.col("node").alias("query"), F.col("vector").alias("target"))
    scored = stored(found.join(nodes, "node").join(targets, "query").select(
        "query", "node", _inner(F.col("target"), F.col("vector")).alias("score")), "scored")
    # Of each node's results, copies included, k + 1 are enough for all queries that share its vector.
    first = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    short = scored.join(copies, "node").withColumn("place", F.row_number().over(first)).filter(F.col("place") <= k + 1)
    order = Window.partitionBy("own").orderBy("place")
    ranked = queries.join(short.drop("node").withColumnRenamed("query", "node"), "node").filter("row <> own").withColumn(
        "rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(F.col("query_id").cast("long").alias("query_id"), "rank",
                                                    F.col("id").alias(id_column), "score")
