"""Runs of words are sent in little room, and texts are split alike one by one and together.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from kassa.llm import lm_scoring, word_runs


def test_runs_of_words_take_less_room_than_their_hashes():
    rng = random.Random(1)
    text = " ".join(f"w{rng.randrange(5000)}" for _ in range(40_000))
    tokens = word_runs.tokens_of(pa.array([text]), lm_scoring.END)
    packed = word_runs.requests(tokens, [False], 4, 48)
    runs = sum(len(np.unique(keys)) for _, keys in word_runs.run_keys(tokens, 48))
    assert sum(len(row["keys"]) + len(row["counts"]) for row in packed.to_pylist()) < 6 * runs


def test_tokens_of_many_texts_are_those_of_each():
    rng = random.Random(2)
    parts = ["a", "B", "Z", "é", "É", "漢", "\0", "\x1c", "\x85", *" \t\n\x0b\x0c\r"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(20))) for _ in range(500))]
    tokens = word_runs.tokens_of(pa.array(texts), lm_scoring.END)
    words, ends = tokens.words.to_pylist(), np.cumsum(tokens.sizes)
    for text, end, size in zip(texts, ends, tokens.sizes):
        assert [words[i] for i in tokens.at[end - size:end]] == lm_scoring.words_of((text or "").encode())
