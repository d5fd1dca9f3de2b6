"""Byte-level BPE by dynamic programming over prefixes.

Of all tokens that end a byte prefix, exactly one can be the last token of that
prefix's BPE encoding: the one that stays apart from the last token of the
prefix before it.  Keeping that one token per prefix gives the encoding of every prefix at
once.  Appending bytes only adds entries, and after an edit the entries before it still
hold, as do those after it once they agree again over the length of the longest token.

Defined results: null texts are empty, empty texts have no tokens,
texts of any length are encoded whole, and the ids decode to the text's exact UTF-8 bytes.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Splits a text into the pieces that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NEVER = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes with their ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixTable:
    """The last token of every byte prefix of one piece, under the vocabulary ``ranks``."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def append(self, more: bytes) -> None:
        """Extend the piece; no earlier entry changes."""
        self.data += more
        self.last += self.vocabulary.last_tokens(self.data, self.last)

    def edit(self, start: int, stop: int, new: bytes) -> int:
        """Replace ``data[start:stop]`` and return how many entries had to be computed."""
        old, tail = self.last, len(self.data) - stop
        self.data = self.data[:start] + new + self.data[stop:]
        self.last = old[:start + 1]
        reach, agreed, first = self.vocabulary.longest, 0, start + len(new) + 1
        while len(self.last) <= len(self.data):
            end = len(self.last)
            self.last += self.vocabulary.last_tokens(self.data[:end], self.last)
            before = end - len(self.data) + tail + stop
            agreed = agreed + 1 if end >= first and self.last[end] == old[before] else 0
            if agreed >= reach and end - first >= 2 * reach:
                self.last += old[before + 1:]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        """The encoding of the whole piece, read off backwards."""
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Vocabulary:
    """Tokens with their merge ranks, and which of them can stand next to each other."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # Finds every token in a text, a character a byte, in the order of where they end.
        finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            finder.add_word(token.decode("latin-1"), (len(token), rank))
        finder.make_automaton()
        self._ending_tokens = finder.iter
        self._edges: dict[int, tuple[list, list]] = {}
        self._apart: dict[tuple[int, int], bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two parts whose merge makes ``token``."""
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                raise ValueError(f"{token!r} can't be made by merging")
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int) -> tuple[list, list]:
        """How the token's first and last part grow: (part, rank at which it is merged on), smallest first."""
        found = self._edges.get(token)
        if found is None:
            data = self.tokens[token]
            found = [(data, NEVER)], [(data, NEVER)]
            if len(data) > 1:
                left, right = self._halves(data)
                for side, part in enumerate((left, right)):
                    inner = self._edge(self.ranks[part])[side]
                    found[side][:0] = inner[:-1] + [(part, token)]
            self._edges[token] = found
        return found

    def apart(self, a: int, b: int) -> bool:
        """Whether BPE leaves a border between neighbouring tokens ``a`` and ``b``."""
        known = self._apart.get((a, b))
        if known is not None:
            return known
        if len(self._apart) > 1_000_000:
            self._apart.clear()
        lefts, rights = self._edge(a)[1], self._edge(b)[0]
        i = j = 0
        while True:
            (left, left_goes), (right, right_goes) = lefts[i], rights[j]
            across = self.ranks.get(left + right, NEVER)
            if across < left_goes and across <= right_goes:
                out = False
                break
            if left_goes == right_goes == NEVER:
                out = True
                break
            if left_goes <= right_goes:
                i += 1
            else:
                j += 1
        self._apart[a, b] = out
        return out

    def last_tokens(self, data: bytes, last: list[int]) -> list[int]:
        """The entries that ``last`` still lacks for the prefixes of ``data``."""
        base = max(0, len(last) - self.longest)  # no token that ends later begins before
        known, first, pairs, apart = last[base:], len(last) - base, self._apart.get, self.apart
        filled = first - 1
        for end, (size, token) in self._ending_tokens(data[base:].decode("latin-1")):
            if end < filled:
                continue  # that prefix has its token
            start = end + 1 - size
            if start or base:
                pair = known[start], token
                joined = pairs(pair)
                if not (apart(*pair) if joined is None else joined):
                    continue
            known.append(token)
            filled += 1
        return known[first:]

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else PrefixTable(self, piece).tokens()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class _Pieces(dict):
    """Remembers the packed ids of pieces, up to a fixed number of them."""

    def __init__(self, encode, size: int):
        self.encode, self.size = encode, size

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.size:
            self.clear()
        out = self[key] = self.encode(key)
        return out


class TextEncoder:
    """Encodes texts piece by piece; ids come packed as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = 400_000):
        self.vocabulary = Vocabulary(ranks)
        self._split = regex.compile(pattern).findall
        self._pieces = _Pieces(lambda p: struct.pack(f"<{len(ids := self.vocabulary.encode_piece(p.encode()))}I", *ids), remembered)
        self._words = _Pieces(lambda w: self._packed(" " + w), remembered)
        # A space next to other white space belongs to a longer piece.
        self._wide_gap = re.compile(r" \s|\s ").search

    def _packed(self, text: str) -> bytes:
        return b"".join(map(self._pieces.__getitem__, self._split(text)))

    def encode(self, text: str) -> bytes:
        """A lone space always begins a piece, so what follows each can be encoded, and remembered, alone."""
        if self._wide_gap(text):
            return self._packed(text)
        first, *words = text.split(" ")
        return self._packed(first) + b"".join(map(self._words.__getitem__, words))

    def decode(self, packed: bytes) -> bytes:
        return self.vocabulary.decode(np.frombuffer(packed, "<u4").tolist())


_ENCODERS: dict[int, TextEncoder] = {}


def _worker_encoder(version: int, ranks: Callable[[], dict[bytes, int]]) -> TextEncoder:
    """This Python worker's encoder, which keeps the pieces it remembers from one task to the next."""
    if version not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[version] = TextEncoder(ranks())
    return _ENCODERS[version]


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Per document: id, ``n_tokens``, SHA-256 of the packed ids and of the decoded bytes, and the ``ids``.

    The vocabulary, of fixed size, goes to every executor once.
    """
    shared, version = docs.sparkSession.sparkContext.broadcast(ranks), hash(frozenset(ranks.items()))
    id_type = docs.schema[id_column].dataType.simpleString()
    ids_field = ", ids array<int>" if with_ids else ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(version, lambda: shared.value)
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                packed = [encoder.encode(text or "") for text in part.column(1).to_pylist()]
                columns = [part.column(0), pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                           pa.array([hashlib.sha256(ids).hexdigest() for ids in packed]),
                           pa.array([hashlib.sha256(encoder.decode(ids)).hexdigest() for ids in packed])]
                if with_ids:
                    offsets = np.cumsum([0] + [len(ids) // 4 for ids in packed]).astype(np.int32)
                    values = pa.array(np.frombuffer(b"".join(packed), "<i4"))
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), values))
                names = [id_column, "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names[:len(columns)])

    return docs.select(F.col(id_column), F.col(text_column).cast("string").alias("text")).mapInArrow(
        encode, f"`{id_column}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string{ids_field}")
