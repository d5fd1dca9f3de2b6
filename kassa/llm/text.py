"""Words of many texts at once, found and hashed in numpy on Arrow's own buffers.

A column of texts is one run of bytes with an offset per row.  Words are
located and hashed on that run, without a Python object per word, so one core
handles tens of megabytes a second and memory stays at a fixed multiple of
the slice size.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

# White space that separates words: space and the bytes 0x09 to 0x0D.
WHITE = b" \t\n\x0b\x0c\r"
# Deletes, or looks for, the same white space in Spark's regular expressions.
WHITE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _lower_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    return table


def spaced_words() -> np.ndarray:
    """Byte table for words between white space: A-Z lowered, 0 where no word runs.

    The byte 0 itself may be part of a word, so it takes the place of a
    separator's code, 0x20, which no word contains.
    """
    table = _lower_table()
    table[0] = 0x20
    table[list(WHITE)] = 0
    return table


def letter_words() -> np.ndarray:
    """Byte table for words of letters and digits (any byte above 127 counts as a letter)."""
    table = _lower_table()
    for b in range(128):
        if not chr(b).isalnum():
            table[b] = 0
    return table


class Words(NamedTuple):
    """The words of some rows: a hash each (one column per prefix length), and how many each row has."""

    hashes: np.ndarray
    per_row: np.ndarray


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``slice_bytes``: first row, end row, bytes, offsets into them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


_MIX = np.random.default_rng(20240611).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(data: np.ndarray, offsets: np.ndarray, table: np.ndarray, prefixes: tuple[int, ...] = ()) -> Words:
    """Hash every word of the rows in ``data``; ``prefixes`` adds hashes of the words' first so many bytes."""
    rows = len(offsets) - 1
    codes = table[data]
    at = np.flatnonzero(codes).astype(np.int64)
    if not len(at):
        return Words(np.empty((0, 1 + len(prefixes)), np.uint64), np.zeros(rows, np.int64))
    fresh = np.empty(len(at), bool)
    fresh[0] = True
    np.not_equal(at[1:], at[:-1] + 1, out=fresh[1:])
    begins = np.searchsorted(at, offsets[:-1])
    fresh[begins[begins < len(at)]] = True
    first = np.flatnonzero(fresh)
    lengths = np.diff(np.append(first, len(at)))
    place = np.arange(len(at)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE))
    values = _MIX[codes[at]] * powers[place]
    columns = [np.add.reduceat(values, first)]
    for length in prefixes:
        columns.append(np.add.reduceat(np.where(place < length, values, np.uint64(0)), first))
    hashes = np.stack(columns, axis=1)
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    per_row = np.diff(np.searchsorted(at[first], offsets))
    return Words(hashes, per_row)
