"""How often runs of two and three words occur in a corpus, for blocks of texts that ask.

A run is known by a hash of its words.  Every block sends the sorted hashes of its runs, cut
into ranges, with their counts in its training texts; each range is summed over all blocks and sent back in the
same order.  No task holds more than one block or one range, and frequent words are spread over all ranges.
Sorted hashes lie close together, so their packed gaps take about half the room of the hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

LENGTHS = (2, 3)
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Texts as their distinct words, the place of each token among those, and how many tokens each text has."""

    words: pa.Array
    at: np.ndarray
    sizes: np.ndarray


def tokens_of(texts: pa.Array, end: bytes) -> Tokens:
    """Lower-cased words of each text, then ``end``."""
    split = pa.compute.ascii_split_whitespace(pa.compute.ascii_lower(texts.fill_null("")))
    words, owner = split.flatten(), pa.compute.list_parent_indices(split)
    some = pa.compute.greater(pa.compute.binary_length(words), 0)
    coded, owner = words.filter(some).dictionary_encode(), owner.filter(some).to_numpy()
    at = np.full(len(owner) + len(texts), len(coded.dictionary), np.int64)
    at[np.arange(len(owner)) + owner] = coded.indices.to_numpy()
    return Tokens(pa.concat_arrays([coded.dictionary.cast(pa.binary()), pa.array([end])]), at,
                  np.bincount(owner, minlength=len(texts)) + 1)


def _listed(texts: list[list[bytes]]) -> Tokens:
    coded = pa.array([word for words in texts for word in words], pa.binary()).dictionary_encode()
    return Tokens(coded.dictionary, coded.indices.to_numpy(), np.array([len(words) for words in texts]))


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte: all lowest bytes first, the highest last."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return len(numbers).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return keys ^ (keys >> np.uint64(32))


def run_keys(texts: Tokens | list[list[bytes]], bits: int = 64) -> Iterator[tuple[int, np.ndarray]]:
    """For each length of run, the hash of the run that ends at each word; texts begin after empty words."""
    words, at, sizes = texts if isinstance(texts, Tokens) else _listed(texts)
    word = pd.util.hash_array(np.array(words.to_pylist(), object), categorize=False)[at]
    place = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = word
    for back in range(1, max(LENGTHS)):
        keys = _mixed(keys * _MIX + np.where(place >= back, np.roll(word, back), np.uint64(0)))
        yield back + 1, keys >> np.uint64(64 - bits)


def _cuts(keys: np.ndarray, ranges: int, bits: int) -> np.ndarray:
    """Where each of the even ranges of hashes begins and ends among sorted keys."""
    starts = np.array([(i << bits) // ranges for i in range(ranges)], np.uint64)
    return np.append(np.searchsorted(keys, starts), len(keys))


def requests(texts: Tokens | list[list[bytes]], held_out: list[bool], ranges: int, bits: int = 64) -> pa.Table:
    """(length, range, keys, counts) of all runs in the texts, counted where not held out."""
    sizes = texts.sizes if isinstance(texts, Tokens) else [len(words) for words in texts]
    learned = np.repeat(~np.array(held_out, bool), sizes)
    rows = []
    for length, keys in run_keys(texts, bits):
        order = np.argsort(keys)
        keys, mine = keys[order], learned[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[first], np.add.reduceat(mine.astype(np.int64), first)
        cuts = _cuts(keys, ranges, bits)
        rows += [(length, i, _packed(np.diff(keys[a:b], prepend=np.uint64(0))), _packed(counts[a:b]))
                 for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:]))]
    return pa.table(dict(zip(("length", "range", "keys", "counts"), map(pa.array, zip(*rows)))),
                    pa.schema([("length", pa.int64()), ("range", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))


def _add(table: pa.Table) -> pa.Table:
    keys = [np.cumsum(_unpacked(k.as_py())) for k in table["keys"]]
    counts = np.concatenate([_unpacked(c.as_py()) for c in table["counts"]])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    summed = np.bincount(place, counts, len(distinct)).astype(np.int64)
    times, n = np.unique(summed[summed > 0], return_counts=True)
    ends = np.cumsum([len(k) for k in keys])
    parts = [_packed(part) for part in np.split(summed[place], ends[:-1])]
    histogram = [list(zip(times.tolist(), n.tolist()))] + [[]] * (len(keys) - 1)
    return pa.table({"block": table["block"], "length": table["length"], "range": table["range"], "counts": pa.array(parts, pa.binary()),
                     "histogram": pa.array(histogram, pa.map_(pa.int64(), pa.int64()))})


def totals(asked: DataFrame) -> DataFrame:
    """The requests of all blocks with counts over the corpus; one row of each range has how many runs occur how often."""
    return asked.groupBy("length", "range").applyInArrow(
        _add, "block long, length long, range long, counts binary, histogram map<long,long>")


def totals_of(packed: pa.Table, length: int, keys: np.ndarray) -> np.ndarray:
    """For each key of a block its count over the corpus, from the block's rows of :func:`totals`."""
    mine = packed.filter(pa.compute.equal(packed["length"], length)).sort_by("range")
    counts = np.concatenate([_unpacked(c.as_py()) for c in mine["counts"]]).astype(np.int64)
    return counts[np.unique(keys, return_inverse=True)[1]]


def prior_weight(contexts: dict[int, int], once: int) -> float:
    """As how many occurrences the shorter context's probability counts.

    ``contexts`` tells how many contexts occur how often.  The weight gives new words the share
    of the runs that occurred only ``once``, which is how often a next run would be new.
    """
    times, n = np.array(list(contexts), float), np.array(list(contexts.values()), float)
    low, high = 1e-3, 1e6
    for _ in range(60):
        middle = (low * high) ** 0.5
        low, high = (middle, high) if (n * times * middle / (times + middle)).sum() < once else (low, middle)
    return high
