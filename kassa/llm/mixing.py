"""Mix sources towards target weights by pivotal dependent rounding.

Each source's documents should be taken ``target / size`` times.  The whole
part of that number is taken at once.  The fractional part is rounded in pairs:
words move from one document of a pair to the other, in a random direction that keeps
each one's expectation, until one of the two is taken wholly or not at all.  The other
goes on to the next pair.  Pairs are formed in small chunks, the one document left by each chunk
meets those of other chunks one level up, and so on to a single document per source.  A
source therefore misses its target by less than one document.

Defined results: null and blank texts have size 0 and are never taken;
null sources are one source, ordered last; repeated rows are separate rows; random
draws depend on ids, texts and the seed alone, so reruns agree however the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.storage import stored
from kassa.llm.text import WORD_PATTERN

CYCLE = (5, 2, 1)
MOST_COPIES = 3
CHUNK = 64


def source_targets(sizes: DataFrame, cycle: tuple[int, ...] = CYCLE, most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``n`` and ``target`` from rows of (source, size).

    The sources, by code point, take the weights of ``cycle`` in turn and share the total.  What exceeds
    ``most`` times a source's size is shared again among the others.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, cycle)), (place % len(cycle) + 1).cast("int"))
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
                     .withColumn("weight", weight.cast("double")), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full, before = 0.0, F.lit(False), -1
    while True:  # ends: each turn fills at least one more source, and not all can be full
        sums = sources.agg(F.sum(F.when(full, most * F.col("source_size")).otherwise(0)),
                           F.sum(F.when(full, 0.0).otherwise(F.col("weight"))), F.count_if(full)).first()
        if sums[2] == before or not sums[1]:
            break
        before, share = sums[2], (total - sums[0]) / sums[1]
        full = most * F.col("source_size") <= F.col("weight") * share
    target = F.least(F.col("source_size") * float(most), F.col("weight") * share)
    return sources.select("source", "source_size", "n", target.alias("target"))


def _draw(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def _meet(state: Column, b: Column) -> Column:
    """Pair the document held so far with ``b``: one is settled, the other is held."""
    a = state["held"]
    up = F.least(a["size"] * (1 - a["part"]), b["size"] * b["part"])
    down = F.least(a["size"] * a["part"], b["size"] * (1 - b["part"]))
    rise = _draw(a["draw"], b["draw"]) * (up + down) < down

    def outcome(settled: Column, taken: bool, other: Column, words: Column) -> Column:
        part = F.greatest(F.lit(0.0), F.least(F.lit(1.0), other["part"] + words / other["size"]))
        held = F.struct(other["draw"].alias("draw"), other["row"].alias("row"), other["size"].alias("size"),
                        part.alias("part"))
        done = F.struct(settled["row"].alias("row"), F.lit(taken).alias("taken"))
        return F.struct(held.alias("held"), F.concat(state["done"], F.array(done)).alias("done"))

    first = F.struct(b.alias("held"), state["done"].alias("done"))
    return (F.when(a.isNull(), first)
            .when(rise & (a["size"] * (1 - a["part"]) <= b["size"] * b["part"]), outcome(a, True, b, -up))
            .when(rise, outcome(b, False, a, up))
            .when(a["size"] * a["part"] <= b["size"] * (1 - b["part"]), outcome(a, False, b, down))
            .otherwise(outcome(b, True, a, -down)))


ITEM = "struct<draw:bigint,row:bigint,size:double,part:double>"


def pivotal_round(items: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Round ``part`` of (source, n, row, draw, size, part) to 0 or 1; returns (row, taken).

    Within each source the words taken, ``size * part`` in total, are kept but for one document.
    """
    chunks = F.ceil(F.col("n") / chunk)
    level = items.select("source", chunks.alias("chunks"), F.pmod("draw", chunks).alias("chunk"),
                         F.struct("draw", "row", F.col("size").cast("double").alias("size"), "part").alias("item"))
    start = F.struct(F.lit(None).cast(ITEM).alias("held"),
                     F.array().cast("array<struct<row:bigint,taken:boolean>>").alias("done"))
    settled, step = [], 0
    while True:
        folded = level.groupBy("source", "chunks", "chunk").agg(F.aggregate(
            F.array_sort(F.collect_list("item")), start, _meet).alias("state"))
        folded = stored(folded.select("source", "chunks", "chunk", "state.*"), f"level_{step}")
        settled.append(folded.select(F.inline("done")))
        if not folded.filter("chunks > 1").limit(1).count():
            break
        up = F.ceil(F.col("chunks") / chunk)
        level = folded.select("source", up.alias("chunks"), F.pmod("chunk", up).alias("chunk"),
                              F.col("held").alias("item"))
        step += 1
    last = folded.select(F.col("held.row").alias("row"), (_draw(F.col("held.draw")) < F.col("held.part")).alias("taken"))
    for done in settled:
        last = last.unionByName(done)
    return last


def mix(docs: DataFrame, cycle: tuple[int, ...] = CYCLE, most: int = MOST_COPIES, seed: int = 1,
        id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        keep: list[str] | None = None) -> DataFrame:
    """Per document: id, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` words.

    ``keep`` names columns of ``docs`` to return in a struct ``doc``.
    """
    size = F.regexp_count(F.coalesce(F.col(text_column), F.lit("")), F.lit(WORD_PATTERN)).cast("long")
    kept = [F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")] if keep else []
    sized = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                               F.col(source_column).alias("source"), size.alias("size"), F.xxhash64(text_column).alias("print"), *kept), "sizes")
    targets = source_targets(sized, cycle, most)
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    small = sized.drop("doc").join(targets.withColumn("times", times), sized["source"].eqNullSafe(targets["source"])).drop(
        targets["source"]).withColumns({"whole": F.floor("times"), "part": F.col("times") - F.floor("times")})
    draw = F.xxhash64(F.col("id").cast("string"), F.col("print"), F.lit(seed))
    rounded = pivotal_round(small.filter("size > 0 and part > 0").withColumn("draw", draw))
    copies = (F.col("whole") + F.coalesce(F.col("taken").cast("long"), F.lit(0))).cast("long")
    chosen = small.join(rounded, "row", "left").withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
    if keep:
        chosen = chosen.join(sized.select("row", "doc"), "row")
    return chosen.select(F.col("id").alias(id_column), "size", "source_size", "target", "copies",
                         (F.col("size") * F.col("copies")).alias("taken"), *(["doc"] if keep else []))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken, all columns unchanged."""
    taken = mix(docs, keep=docs.columns, **options).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
