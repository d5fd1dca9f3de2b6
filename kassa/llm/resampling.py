"""Drawing documents that resemble a target text collection, by importance resampling.

A document's words and pairs of words fall into a fixed number of buckets.  The log ratio
of a bucket's share in the target to its share in the corpus is its gain, and the mean gain of a
document's features its weight.  Random noise (Gumbel's distribution, fixed by the
document's id) is added to each weight, so that the highest scores are a draw without
replacement in proportion to the exponential of the weights.

The draw needs no global sort.  The scores are stored, and jobs that only count rows close in
on the lowest score that is drawn, then on the id among the documents with that
score.  Only the drawn rows are then sorted, by ranges.

Defined results: null and empty texts have no features and weight 0; null ids draw alike and come
last among equal scores; of rows repeated with the same id any may be drawn, each at most once.
"""

from __future__ import annotations

import functools
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.ordering import sum_before
from kassa.llm.storage import stored
from kassa.llm.text import letter_words, slices

BUCKETS = 10_000
LONGEST = 128  # bytes of a word up to which checksums come from tables
HALVINGS = 8  # of the searched range in one counting job


# ------------------------------------------------------------------ features

@functools.cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 taken apart, for words of up to ``LONGEST`` bytes.

    The checksum without its fixed start and end values is linear, so that of a word is the XOR of
    its bytes' own: ``byte[k, b]`` for byte b with k bytes after it, and ``start[n]`` for the start
    and end values of n bytes.  ``shift[k, i, b]`` carries byte i of a checksum past k more bytes.
    """
    def plain(data: bytes) -> int:
        return zlib.crc32(data) ^ zlib.crc32(bytes(len(data)))

    single = np.array([plain(bytes([b])) for b in range(256)], np.uint32)

    def pass_one(values: np.ndarray) -> np.ndarray:
        return single[values & 0xFF] ^ (values >> 8)

    byte, shift = [single], [np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]]
    for _ in range(LONGEST + 1):
        byte.append(pass_one(byte[-1]))
        shift.append(pass_one(shift[-1]))
    start = np.array([zlib.crc32(bytes(n)) for n in range(2 * LONGEST + 2)], np.uint32)
    return np.stack(byte), np.stack(shift), start


def feature_checksums(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of all words and of all pairs "word word" of some rows; the row of each word and of each pair."""
    codes = letter_words()[data]
    at = np.flatnonzero(codes)
    if not len(at):
        return (np.empty(0, np.uint32),) * 2 + (np.empty(0, np.int64),) * 2
    fresh = np.append(True, np.diff(at) > 1)
    begins = np.searchsorted(at, offsets[:-1])
    fresh[begins[begins < len(at)]] = True
    first = np.flatnonzero(fresh)
    ends = np.append(first[1:], len(at))
    lengths = ends - first
    rows = np.searchsorted(offsets, at[first], side="right") - 1
    byte, shift, start = _tables()
    letters = codes[at]
    after = np.repeat(ends, lengths) - 1 - np.arange(len(at))
    word = np.bitwise_xor.reduceat(byte[np.minimum(after, LONGEST), letters], first)
    short = np.minimum(lengths, LONGEST)
    left = np.flatnonzero(rows[1:] == rows[:-1])
    right = left + 1
    past, value = short[right], word[left]
    value = shift[1, 0, value & 0xFF] ^ shift[1, 1, value >> 8 & 0xFF] ^ shift[1, 2, value >> 16 & 0xFF] \
        ^ shift[1, 3, value >> 24] ^ byte[0, 0x20]
    pair = shift[past, 0, value & 0xFF] ^ shift[past, 1, value >> 8 & 0xFF] ^ shift[past, 2, value >> 16 & 0xFF] \
        ^ shift[past, 3, value >> 24] ^ word[right] ^ start[short[left] + 1 + past]
    word = word ^ start[short]
    for i in np.flatnonzero(lengths > LONGEST):
        word[i] = zlib.crc32(letters[first[i]:ends[i]].tobytes())
    for i in np.flatnonzero((lengths[left] > LONGEST) | (lengths[right] > LONGEST)):
        a, b = left[i], right[i]
        pair[i] = zlib.crc32(letters[first[a]:ends[a]].tobytes() + b" " + letters[first[b]:ends[b]].tobytes())
    return word, pair, rows, rows[left]


def bucket_counts(docs: DataFrame, text_column: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket; tasks send one count per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                word, pair, _, _ = feature_checksums(data, offsets)
                total += np.bincount(np.concatenate([word, pair]) % buckets, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(found, pa.int64()), "n": pa.array(total[found], pa.int64())})

    parts = docs.select(text_column).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    n, all_s, all_t = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_s + n) / ((s + 1) * (all_t + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight): the mean gain of each document's features, rounded down."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, data, offsets in slices(batch.column(1)):
                word, pair, word_rows, pair_rows = feature_checksums(data, offsets)
                rows = end - start
                words = np.bincount(word_rows, minlength=rows)
                features = words + np.bincount(pair_rows, minlength=rows)
                total = np.zeros(rows, np.int64)
                np.add.at(total, word_rows, gains[word % len(gains)])
                np.add.at(total, pair_rows, gains[pair % len(gains)])
                yield pa.record_batch({"id": batch.column(0)[start:end], "n_words": pa.array(words, pa.int64()),
                                       "n_features": pa.array(features, pa.int64()),
                                       "weight": pa.array(total // np.maximum(features, 1), pa.int64())})

    return docs.select(F.col(id_column).cast("long").alias("id"), text_column).mapInArrow(
        weigh, "id long, n_words long, n_features long, weight long")


# ---------------------------------------------------------------------- draw

def gumbel_noise(id_column: Column, seed: int) -> Column:
    """A thousand times a draw from Gumbel's distribution, rounded down, the same for an id in every run."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share)))


def first_rows(df: DataFrame, keys: list[str], k: int) -> Column:
    """A condition that holds for exactly the first ``k`` rows by ``keys``, integers that together tell rows apart.

    Each job counts the rows in equal parts of the range that still holds the last of them, one
    key after the other.  Only those counts reach the driver.
    """
    before, tied = F.lit(False), F.lit(True)
    for key in keys:
        ends = df.filter(tied).agg(F.min(key), F.max(key), F.count(F.lit(1))).first()
        if k == 0 or ends[2] == 0:
            return before
        if k >= ends[2]:
            return before | tied
        low, high = ends[0], ends[1]
        while low < high:
            width = max(1, -(-(high - low + 1) >> HALVINGS))
            part = F.expr(f"(cast(`{key}` as decimal(20, 0)) - ({low})) div {width}").alias("part")
            found = df.filter(tied & F.col(key).between(low, high)).groupBy(part).count().collect()
            for chosen, n in sorted((row["part"], row["count"]) for row in found):
                if k <= n:
                    break
                k -= n
            low, high = low + chosen * width, min(high, low + (chosen + 1) * width - 1)
        before, tied = before | (tied & (F.col(key) < low)), tied & (F.col(key) == low)
    return before | tied


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7,
             buckets: int = BUCKETS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's id, ``n_features``, ``weight``, ``score`` and ``rank``, which is null unless it is drawn.

    ``percent`` of the documents with at least ``least_words`` words are drawn, highest scores
    first, equal ones by id.  Ids are integers.
    """
    gains = bucket_gains(bucket_counts(docs, text_column, buckets), bucket_counts(target, text_column, buckets))
    last = F.lit((1 << 63) - 1)
    scored = stored(weighted(docs, gains, id_column, text_column).select(
        "*", (F.col("weight") + gumbel_noise(F.col("id"), seed)).alias("score"),
        F.coalesce("id", last).alias("_id"), F.monotonically_increasing_id().alias("_row")
    ).withColumn("_down", -F.col("score")), "scores")
    eligible = F.col("n_words") >= least_words
    able = scored.filter(eligible)
    drawn = eligible & first_rows(able, ["_down", "_id", "_row"], percent * able.count() // 100)
    ordered = sum_before(scored.filter(drawn).select("*", F.lit("").alias("_all"), F.lit(1).alias("_one")),
                         "_all", ["_down", "_id", "_row"], "_one", "_before")
    columns = [F.col("id").alias(id_column), "n_features", "weight", "score"]
    return ordered.select(*columns, (F.col("_before") + 1).cast("long").alias("rank")).unionByName(
        scored.filter(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))
