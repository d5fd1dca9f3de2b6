"""A byte-level language model by logistic context mixing, for words on their own.

A word is spelled byte by byte up to its closing space, and each byte as a few
yes-or-no decisions along a Huffman tree.  For every decision, several predictors
look up how often each answer followed their hashed context: the last two or three bytes in
this language, the last five in any, or the whole word so far, in this language and in any.  Their log odds are added with weights chosen by a gate (the
place in the word and how often its beginning was seen); the weights are learned online, one
gradient step after another.  A last table corrects the mixed odds to the frequencies observed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

SLOT_BITS = 20
CONTEXTS = 5
PLACES, SEEN = 5, 10
GATES = PLACES * SEEN
LEVELS = 33  # of mixed log odds from -8 to 8 in the correcting table
CLOSE, END = 0x20, 0x0A  # follow a word; stands for the end of a text
LOG10 = np.log(10.0)


def code_tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Huffman paths of the 256 bytes: start and length in flat arrays of tree nodes and answers."""
    heap = [(int(n) + 1, byte, byte) for byte, n in enumerate(counts)]
    heapq.heapify(heap)
    paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
    below = {byte: [byte] for byte in range(256)}
    for node in range(255):
        (n0, _, zero), (n1, _, one) = heapq.heappop(heap), heapq.heappop(heap)
        for answer, side in ((0, zero), (1, one)):
            for byte in below[side]:
                paths[byte].append((node, answer))
        below[256 + node] = below.pop(zero) + below.pop(one)
        heapq.heappush(heap, (n0 + n1, 256 + node, 256 + node))
    lengths = np.array([len(p) for p in paths])
    flat = [step for path in paths for step in reversed(path)]
    return (np.cumsum(lengths) - lengths, lengths, np.array([n for n, _ in flat], np.uint64),
            np.array([a for _, a in flat], np.int8))


@dataclass
class ContextMixer:
    byte_counts: np.ndarray
    counts: np.ndarray = field(default_factory=lambda: np.zeros((CONTEXTS, 2, 1 << SLOT_BITS), np.float32))
    weights: np.ndarray = field(default_factory=lambda: np.full((GATES, CONTEXTS), 0.3))
    curvature: np.ndarray = field(default_factory=lambda: np.tile(np.eye(CONTEXTS) * 100.0, (GATES, 1, 1)))
    observed: np.ndarray = field(default_factory=lambda: np.zeros((2, GATES * LEVELS)))

    def __post_init__(self):
        self.starts, self.lengths, self.nodes, self.answers = code_tree(self.byte_counts)

    def decisions(self, words: list[bytes], styles: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per decision: its word, its slot under every context, its answer, and its byte's place in the word.

        ``styles`` holds a 64-bit number for each word's language.
        """
        data = np.frombuffer(b"".join(w if w == b"\n" else w + b" " for w in words), np.uint8)
        sizes = np.array([len(w) + (w != b"\n") for w in words])
        first = np.cumsum(sizes) - sizes
        word = np.repeat(np.arange(len(words)), sizes)
        place = np.arange(len(data)) - first[word]
        mix = np.uint64(0x9E3779B97F4A7C15)
        hashes = np.empty((CONTEXTS, len(data)), np.uint64)
        recent = np.zeros(len(data), np.uint64)
        for back in range(1, 6):
            earlier = np.full(len(data), CLOSE, np.uint64)
            earlier[back:] = np.where(place[back:] >= back, data[:-back], CLOSE)
            recent = recent * np.uint64(257) + earlier + np.uint64(1)
            if back in (2, 3, 5):
                hashes[(2, 3, 5).index(back)] = recent * mix
        style = styles.astype(np.uint64)[word]
        powers = np.cumprod(np.full(int(sizes.max()), mix))
        spelled = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F) * powers[place])
        before = np.concatenate([[np.uint64(0)], spelled[:-1]])
        hashes[3] = (before - before[first][word] + place.astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        hashes[4] = hashes[3] ^ style
        hashes[:2] ^= style
        steps = self.lengths[data]
        byte = np.repeat(np.arange(len(data)), steps)
        path = self.starts[data][byte] + np.arange(len(byte)) - (np.cumsum(steps) - steps)[byte]
        nodes = (self.nodes[path] + np.uint64(1)) * np.uint64(0xA0761D6478BD642F)
        slots = hashes[:, byte] ^ (hashes[:, byte] >> np.uint64(29))
        slots = ((slots + nodes) * mix) >> np.uint64(64 - SLOT_BITS)
        return word[byte], slots.astype(np.int64), self.answers[path], place[byte]

    def count(self, words: list[bytes], styles: np.ndarray, times: np.ndarray) -> None:
        """Add ``times`` occurrences of each word to the counts of all contexts."""
        word, slots, answers, _ = self.decisions(words, styles)
        for context in range(CONTEXTS):
            for answer in (0, 1):
                mine = answers == answer
                np.add.at(self.counts[context, answer], slots[context, mine], times[word[mine]].astype(np.float32))

    def _odds(self, slots: np.ndarray, answers: np.ndarray, place: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each context and the gate; ``own`` occurrences of the word itself are left out."""
        zero, one = (np.stack([self.counts[c, a][slots[c]] for c in range(CONTEXTS)]) for a in (0, 1))
        if own:
            zero, one = np.maximum(zero - own * (answers == 0), 0), np.maximum(one - own * (answers == 1), 0)
        seen = np.minimum(np.log2(1 + zero[-1] + one[-1]), SEEN - 1).astype(np.int64)
        return np.log((one + 0.4) / (zero + 0.4)), np.minimum(place, PLACES - 1) * SEEN + seen

    def learn(self, words: list[bytes], styles: np.ndarray, times: np.ndarray, block: int = 8192) -> None:
        """One online pass: predict each occurrence as if it were new, then move the weights of its gate.

        Steps are Newton steps, scaled by the curvature summed up so far, so they shrink as a gate learns.
        """
        word, slots, answers, place = self.decisions(words, styles)
        odds, gates = self._odds(slots, answers, place, 1)
        for first in range(0, len(gates), block):
            part = slice(first, first + block)
            gate, inputs, weight = gates[part], odds[:, part], times[word[part]]
            mixed = np.einsum("nk,kn->n", self.weights[gate], inputs)
            chance = 1 / (1 + np.exp(-np.clip(mixed, -20, 20)))
            level = self._level(gate, mixed)
            for answer in (0, 1):
                self.observed[answer] += np.bincount(level, (answers[part] == answer) * weight, GATES * LEVELS)
            error, bend = (answers[part] - chance) * weight, np.maximum(chance * (1 - chance), 1e-3) * weight
            slope = np.stack([np.bincount(gate, error * x, GATES) for x in inputs], axis=1)
            for i in range(CONTEXTS):
                for j in range(i + 1):
                    more = np.bincount(gate, bend * inputs[i] * inputs[j], GATES)
                    self.curvature[:, i, j] += more
                    self.curvature[:, j, i] += more * (i != j)
            self.weights += np.clip(np.linalg.solve(self.curvature, slope[:, :, None])[:, :, 0], -0.5, 0.5)

    @staticmethod
    def _level(gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        return gate * LEVELS + np.rint((np.clip(mixed, -8, 8) + 8) * (LEVELS - 1) / 16).astype(np.int64)

    def log10_probability(self, words: list[bytes], styles: np.ndarray) -> np.ndarray:
        word, slots, answers, place = self.decisions(words, styles)
        odds, gate = self._odds(slots, answers, place, 0)
        mixed = np.einsum("nk,kn->n", self.weights[gate], odds)
        mixed = np.clip(mixed, -20, 20)
        level = self._level(gate, mixed)
        zero, one = self.observed[0][level], self.observed[1][level]
        # The mixer's own odds count as some observations, so rarely seen levels change little.
        chance = 1 / (1 + np.exp(-mixed))
        refined = (one + 50 * chance) / (one + zero + 50)
        chance = np.clip((chance + refined) / 2, 1e-9, 1 - 1e-9)
        return np.bincount(word, np.log(np.where(answers == 1, chance, 1 - chance)), len(words)) / LOG10


def in_batches(words: list[bytes], letters: int = 300_000) -> Iterator[slice]:
    """Runs of words of about so many bytes in total, which bounds the memory of one step."""
    ends = np.cumsum([len(w) + 1 for w in words])
    first = 0
    while first < len(words):
        done = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, done + letters, side="right")), first + 1)
        yield slice(first, last)
        first = last
