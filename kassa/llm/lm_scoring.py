"""Language-model scores of documents, with a model learned from the corpus itself.

A text is its lower-cased words and one end.  The words of all documents are
counted, spelled by the mixing model of :mod:`kassa.llm.mixing_model` once each, and the results
go back to the documents that hold them.  Documents are dealt into blocks of bounded size; a block asks
for each of its words once, so what is shuffled follows the blocks' vocabularies rather
than the running text, and no task or broadcast ever holds the whole vocabulary.

A word's probability also depends on the one and the two words before it.  How often each pair and each
run of three words occurs is counted over the running text of all training documents (:mod:`kassa.llm.word_runs`).
The spelled probability counts as some occurrences after the last word, and what results as some after
the last two.

Some contexts are kept apart by ``style``, the document's language.  The language is paid for
like a word: its own log probability is part of the score, which makes the score that of the
language and the text together, never more than that of the text alone.

Defined results: null and empty texts consist of their end alone; without
training documents the counts are zero and the model knows nothing; repeated rows are scored each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.mixing_model import CONTEXTS, GATES, LEVELS, SLOT_BITS, ContextMixer, in_batches
from kassa.llm.storage import shuffles_removed, stored
from kassa.llm.word_runs import LENGTHS, Tokens, prior_weight, requests, run_keys, tokens_of, totals, totals_of

BLOCK_BYTES = 24 << 20
RANGES = 16  # into which each context's table is cut on its way through the shuffle

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
END = b"\n"


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased words of a text, then its end."""
    return [*(text or b"").translate(_LOWER).split(), END]


def _by_style(texts: pa.Table) -> tuple[Tokens, pa.DictionaryArray, pa.DictionaryArray]:
    """The tokens of some texts, the texts' styles, and for each token the number of its style and word."""
    tokens, styles = tokens_of(texts["text"].combine_chunks(), END), texts["style"].combine_chunks().dictionary_encode()
    pairs = np.repeat(styles.indices.to_numpy().astype(np.int64) * len(tokens.words), tokens.sizes) + tokens.at
    return tokens, styles, pa.array(pairs).dictionary_encode()


def _count_words(table: pa.Table, ranges: int, bits: int) -> pa.Table:
    """A block's words by style, and its runs of words in packed rows."""
    block, held = table["block"][0].as_py(), table["held_out"].to_numpy()
    tokens, styles, pairs = _by_style(table)
    style, word = np.divmod(pairs.dictionary.to_numpy(), len(tokens.words))
    at, learned = pairs.indices.to_numpy(), np.repeat(~held, tokens.sizes)
    n = np.bincount(at, learned, len(word)).astype(np.int64)
    # The weights are learned in the order in which training texts bring up their words.
    first, places = np.full(len(word), len(at)), np.flatnonzero(learned)[::-1]
    first[at[places]] = places
    order = np.lexsort((first, style))
    style, word, n = style[order], word[order], n[order]
    words = pa.table({"block": pa.array(np.full(len(word), block)), "style": styles.dictionary.take(pa.array(style)),
                      "word": tokens.words.take(pa.array(word)), "n": pa.array(n)})
    nothing = lambda rows, kind: pa.nulls(len(rows), kind)
    runs = requests(tokens, held, ranges, bits).append_column("block", pa.array(np.full(len(LENGTHS) * ranges, block)))
    for name, kind in (("style", pa.int64()), ("word", pa.binary()), ("n", pa.int64())):
        runs = runs.append_column(name, nothing(runs, kind))
    for name in ("length", "range", "keys", "counts"):
        words = words.append_column(name, nothing(words, runs.schema.field(name).type))
    return pa.concat_tables([words, runs.select(words.column_names)])


def _numbers(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Words that training holds, their styles, and how often."""
    learned = batch.filter(pa.compute.greater(batch["n"], 0))
    return (learned["word"].to_pylist(), learned["style"].to_numpy(zero_copy_only=False),
            learned["n"].to_numpy(zero_copy_only=False))


@shuffles_removed()
def _byte_counts(vocabulary: DataFrame) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            words, styles, times = _numbers(batch)
            for part in in_batches(words):
                data = np.frombuffer(b" ".join(words[part]) + b" ", np.uint8)
                total += np.bincount(data, np.repeat(times[part], [len(w) + 1 for w in words[part]]), 256)
        yield pa.RecordBatch.from_arrays([pa.array(range(256)), pa.array(total)], ["byte", "n"])

    rows = vocabulary.mapInArrow(count, "byte long, n double").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(256)
    for row in rows:
        counts[row["byte"]] = row["n"]
    return counts


@shuffles_removed()
def _context_counts(vocabulary: DataFrame, model: ContextMixer) -> np.ndarray:
    """The counts of all contexts over the whole vocabulary: a sum of tables of fixed size."""
    size, shared = (1 << SLOT_BITS) // RANGES, model.byte_counts

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine = ContextMixer(shared)
        for batch in batches:
            words, styles, times = _numbers(batch)
            for part in in_batches(words):
                mine.count(words[part], styles[part], times[part])
        tables = mine.counts.reshape(CONTEXTS * 2 * RANGES, size)
        for k, table in enumerate(tables):
            at = np.flatnonzero(table).astype("<u2")  # a range has 65,536 slots
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([zlib.compress(np.diff(at, prepend=at[:1]).tobytes() + at[:1].tobytes(), 1)]),
                                                  pa.array([zlib.compress(table[at].tobytes(), 1)])],
                                                 ["part", "slots", "counts"])

    def add(key: tuple, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.float32)
        for part in parts:
            for slots, counts in zip(part["slots"], part["counts"]):
                gaps = np.frombuffer(zlib.decompress(slots.as_py()), "<u2")
                table[gaps[-1] + np.cumsum(gaps[:-1], dtype=np.int64)] += np.frombuffer(zlib.decompress(counts.as_py()), "<f4")
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([table.tobytes()])], ["part", "counts"])

    partial = vocabulary.mapInArrow(count, "part long, slots binary, counts binary")
    summed = partial.groupBy("part").applyInArrow(add, "part long, counts binary")
    out = np.zeros((CONTEXTS * 2 * RANGES, size), np.float32)
    for row in summed.toLocalIterator():
        out[row["part"]] = np.frombuffer(row["counts"], "<f4")
    return out.reshape(CONTEXTS, 2, 1 << SLOT_BITS)


def _learn_weights(vocabulary: DataFrame, model: ContextMixer) -> None:
    """Each task learns the mixing weights online over its share of the words; the model takes their mean."""
    shared = vocabulary.sparkSession.sparkContext.broadcast(model)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mine, n = shared.value, 0
        mine = ContextMixer(mine.byte_counts, mine.counts)
        for batch in batches:
            words, styles, times = _numbers(batch)
            for part in in_batches(words):
                mine.learn(words[part], styles[part], times[part])
            n += len(words)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([mine.weights.tobytes()]),
                                              pa.array([mine.observed.tobytes()])], ["n", "weights", "observed"])

    total, weights = 0, np.zeros((GATES, CONTEXTS))
    for row in vocabulary.mapInArrow(learn, "n long, weights binary, observed binary").toLocalIterator():
        total += row["n"]
        weights += row["n"] * np.frombuffer(row["weights"]).reshape(GATES, CONTEXTS)
        model.observed = model.observed + np.frombuffer(row["observed"]).reshape(2, GATES * LEVELS)
    if total:
        model.weights = weights / total


def score_documents(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                    style_column: str = "lang", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score all texts by a model of those that ``held_out`` leaves in.

    Per document: id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (unigrams), ``score`` (log10
    probability under the mixing model), ``n_bytes`` (as spelled) and ``bits_per_byte``.
    """
    text = F.col(text_column).cast("string")
    size = int(docs.agg(F.sum(F.octet_length(text))).first()[0] or 0)
    blocks = size // block_bytes + 1
    dealt = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                        F.xxhash64(F.coalesce(F.col(style_column).cast("string"), F.lit(""))).alias("style"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.pmod(F.xxhash64(id_column, text), F.lit(blocks)).cast("long").alias("block"))
    # A range then has as many keys as a block, and hardly any run shares the hash of another.
    ranges, hash_bits = blocks, min(64, max(48, size.bit_length() + 14))
    counted = stored(dealt.groupBy("block").applyInArrow(
        lambda table: _count_words(table, ranges, hash_bits), "block long, style long, word binary, n long, length long, range long, "
                                                   "keys binary, counts binary"), "block_words")
    asked = counted.filter("length is null").select("block", "style", "word", "n")
    runs = stored(totals(counted.filter("length is not null").select("block", "length", "range", "keys", "counts")), "runs")
    in_all = F.sum("n").over(Window.partitionBy("word")).alias("n_all")
    vocabulary = stored(asked.repartition("word").groupBy("style", "word").agg(F.sum("n").alias("n")).select("*", in_all), "vocabulary")
    ending = F.col("word") == F.lit(END)
    with shuffles_removed():
        tokens, distinct, texts_seen, styles_seen = vocabulary.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count_distinct(F.when(F.col("n") > 0, F.col("word"))),
            F.coalesce(F.sum(F.when(ending, F.col("n"))), F.lit(0)), F.count_if(ending & (F.col("n") > 0))).first()
        once = {2: vocabulary.filter("n > 0").groupBy("word").agg(F.sum("n").alias("times")).groupBy("times").agg(
            F.count(F.lit(1)).alias("n"))}
        for length in LENGTHS:
            once[length + 1] = runs.filter(F.col("length") == length).select(F.explode("histogram").alias("times", "n")).groupBy(
                "times").agg(F.sum("n").alias("n"))
        histograms = {length: {r["times"]: r["n"] for r in rows.collect()} for length, rows in once.items()}
    prior = {length: prior_weight(histograms[length], histograms[length + 1].get(1, 0)) for length in LENGTHS}

    model = ContextMixer(_byte_counts(vocabulary))
    model.counts = _context_counts(vocabulary, model)
    _learn_weights(vocabulary, model)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, styles = batch["word"].to_pylist(), batch["style"].to_numpy(zero_copy_only=False)
            scores = [shared.value.log10_probability(words[part], styles[part]) for part in in_batches(words)]
            if scores:
                texts = batch["n"].to_numpy(zero_copy_only=False)  # of an end: as many as texts in its style
                style = np.log10((texts + 0.5) / (texts_seen + 0.5 * (styles_seen + 1)))
                style = np.where([w == END for w in words], style, 0)
                yield pa.RecordBatch.from_arrays([batch["style"], batch["word"], batch["n_all"], pa.array(np.concatenate(scores)),
                                                  pa.array(style)], ["style", "word", "n", "score", "style_score"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        packed = answers.filter(pa.compute.is_valid(answers["length"]))
        answers = answers.filter(pa.compute.is_null(answers["length"]))
        parsed, styles, pairs = _by_style(texts)
        words, n_tokens = answers["word"].combine_chunks(), parsed.sizes
        mine = (pa.compute.index_in(answers["style"].combine_chunks(), styles.dictionary).to_numpy().astype(np.int64) * len(parsed.words)
                + pa.compute.index_in(words, parsed.words).to_numpy())
        order = np.argsort(mine)
        at = order[np.searchsorted(mine[order], pairs.dictionary.to_numpy())][pairs.indices.to_numpy()]
        first = np.cumsum(n_tokens) - n_tokens
        n = answers["n"].to_numpy()
        base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))
        sizes = pa.compute.binary_length(words).to_numpy() + pa.compute.not_equal(words, END).to_numpy(zero_copy_only=False)
        spelled = answers["score"].to_numpy()[at] * np.log(10)
        before = n[at]  # how often the words before a token occur, each time with some word after them
        for length, keys in run_keys(parsed, hash_bits):
            before = np.roll(before, 1)
            before[first] = texts_seen
            times = totals_of(packed, length, keys)
            with np.errstate(divide="ignore"):
                spelled = np.logaddexp(np.log(times), np.log(prior[length]) + spelled) - np.log(before + prior[length])
            before = times
        total = lambda values: np.add.reduceat(values, first)
        n_known, base_score, n_bytes = total((n[at] > 0).astype(np.int64)), total(base[at]), total(sizes[at])
        scores = total(spelled / np.log(10) + answers["style_score"].to_numpy()[at])
        bits = -scores * np.log2(10) / n_bytes
        return pa.table({"id": texts["id"], "held_out": texts["held_out"], "n_tokens": pa.array(n_tokens, pa.int64()),
                         "n_known": pa.array(n_known, pa.int64()), "base_score": pa.array(base_score, pa.float64()),
                         "score": pa.array(scores, pa.float64()), "n_bytes": pa.array(n_bytes, pa.int64()),
                         "bits_per_byte": pa.array(bits, pa.float64())})

    answered = asked.select("block", "style", "word").join(
        vocabulary.mapInArrow(spell, "style long, word binary, n long, score double, style_score double"),
        ["style", "word"]).unionByName(runs.select("block", "length", "range", "counts"), allowMissingColumns=True)
    id_type = docs.schema[id_column].dataType.simpleString()
    scored = dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base_score double, score double, "
               "n_bytes long, bits_per_byte double")
    return scored.select(F.col("id").alias(id_column), "held_out", "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score", "n_bytes", "bits_per_byte")
