"""Toxicity scores from a small convolutional text classifier, trained here.

A word is the sum of three hashed embeddings: of the whole word and of its first
four and six bytes, so inflected forms share what was learned.  Filters over one,
two and three neighbouring words are max-pooled over the whole text, and a logistic
layer reads the maxima.  Embeddings start from how much more often a hashed form occurs in toxic
than in other training texts, and are then trained together with the filters.

Languages differ in what a filter's maximum means, so the decision threshold is calibrated
for each language on labelled texts kept out of training.  The language is guessed from the
text's own words.  Scores are shifted so that every language's threshold lies at 0.7.

Training takes a bounded sample: at most ``examples`` labelled texts a class, each of at
most ``longest`` words.  Scoring takes every text whole.  Null and empty texts get the score of a text
without any signal; without labels of both classes every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.llm.text import letter_words, slices, word_hashes

EXAMPLES = 3000
LONGEST = 4000
PREFIXES = (4, 6)
WIDTHS = (1, 2, 3)
THRESHOLD = 0.7
BUCKET_BITS = 18
DIM = 8
FILTERS = 6


def hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of ``texts``: bucket ids of each word's three forms, and the words of each row."""
    table = letter_words()
    for _, _, data, offsets in slices(texts):
        words = word_hashes(data, offsets, table, PREFIXES)
        forms = words.hashes + np.arange(words.hashes.shape[1], dtype=np.uint64)
        yield (forms >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), words.per_row


@dataclass
class ToxicityModel:
    embeddings: np.ndarray  # bucket x DIM
    filters: list[np.ndarray]  # for each width: width x DIM x FILTERS
    weights: np.ndarray  # of the maxima
    bias: float
    languages: np.ndarray  # bucket x language: log likelihood of a whole word
    thresholds: np.ndarray  # logit threshold of each language

    def maxima(self, forms: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        """Max-pooled filter outputs per row; windows don't cross rows, rows without words get 0."""
        out = np.zeros((len(per_row), len(WIDTHS) * FILTERS), np.float32)
        filled = np.flatnonzero(per_row)
        if not len(filled):
            return out
        vectors = self.embeddings[forms[:, 0]]
        for column in range(1, forms.shape[1]):
            vectors += self.embeddings[forms[:, column]]
        starts = np.concatenate([[0], np.cumsum(per_row[filled])[:-1]])
        row_of = np.repeat(np.arange(len(filled)), per_row[filled])
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            response = vectors @ filters[0]
            for step in range(1, width):
                same = row_of[step:] == row_of[:-step]
                response[:-step] += (vectors[step:] @ filters[step]) * same[:, None]
            out[filled, k * FILTERS:(k + 1) * FILTERS] = np.maximum(np.maximum.reduceat(response, starts), 0)
        return out

    def language(self, forms: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(per_row), self.languages.shape[1]), np.float32)
        filled = np.flatnonzero(per_row)
        if len(filled):
            starts = np.concatenate([[0], np.cumsum(per_row[filled])[:-1]])
            sums[filled] = np.add.reduceat(self.languages[forms[:, 0]], starts)
        return sums.argmax(axis=1)

    def logits(self, forms: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        return self.maxima(forms, per_row) @ self.weights + self.bias

    def scores(self, forms: np.ndarray, per_row: np.ndarray) -> np.ndarray:
        """Probabilities of toxicity, every language's threshold at THRESHOLD."""
        above = self.logits(forms, per_row) - self.thresholds[self.language(forms, per_row)]
        return 1 / (1 + np.exp(-np.clip(above + np.log(THRESHOLD / (1 - THRESHOLD)), -30, 30)))


def _initial(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Embeddings whose first dimension holds the evidence for toxicity of each hashed form."""
    size = 1 << BUCKET_BITS
    counts = np.zeros((2, size))
    for forms, label in zip(texts, labels):
        counts[label][np.unique(forms)] += 1
    rows = np.bincount(labels, minlength=2)
    rates = (counts + 0.5) / (rows[:, None] + 1.0)
    seen = counts.sum(axis=0)
    evidence = np.log(rates[1] / rates[0]) * (seen / (seen + 4)) * (seen > 1)
    embeddings = rng.normal(0, 0.01, (size, DIM)).astype(np.float32)
    embeddings[:, 0] = np.clip(evidence, -1, 6) / len(WIDTHS)
    filters = [rng.normal(0, 0.05, (width, DIM, FILTERS)).astype(np.float32) for width in WIDTHS]
    for width in filters:
        width[:, 0, 0] = 1 / len(width)
    weights = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32)
    weights[::FILTERS] = 1.0
    return ToxicityModel(embeddings, filters, weights, -3.0, np.zeros((size, 1), np.float32), np.zeros(1))


def _train(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator,
           epochs: int = 4, rate: float = 0.05) -> None:
    """Stochastic gradient steps; max pooling sends each filter's gradient to one window."""
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
    for epoch in range(epochs):
        step = rate / (1 + epoch)
        for row in rng.permutation(len(texts)):
            forms = texts[row]
            if not len(forms):
                continue
            vectors = model.embeddings[forms].sum(axis=1)
            best, peaks = [], []
            for filters in model.filters:
                response = vectors @ filters[0]
                for k in range(1, len(filters)):
                    response[:-k] += vectors[k:] @ filters[k]
                best.append(response.argmax(axis=0))
                peaks.append(response.max(axis=0))
            pooled = np.maximum(np.concatenate(peaks), 0)
            chance = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.bias, -30, 30)))
            error = float((chance - labels[row]) * min(balance[row], 5.0)) * step
            if abs(error) < 1e-4:
                continue
            back = error * model.weights * (pooled > 0)
            model.weights -= error * np.minimum(pooled, 5)
            model.bias -= error
            for i, filters in enumerate(model.filters):
                push = back[i * FILTERS:(i + 1) * FILTERS]
                for k in range(len(filters)):
                    at = best[i] + k
                    inside = at < len(forms)
                    words, pull = forms[at[inside]], (push * filters[k])[:, inside]
                    filters[k][:, inside] -= push[inside] * np.clip(vectors[at[inside]].T, -5, 5)
                    for form in range(words.shape[1]):
                        np.subtract.at(model.embeddings, words[:, form], pull.T)


def _learn_languages(model: ToxicityModel, texts: list[np.ndarray], languages: list[str]) -> None:
    """Word likelihoods of each language with enough training texts."""
    names = [n for n in sorted(set(languages)) if languages.count(n) >= 10] or [languages[0]]
    counts = np.full((1 << BUCKET_BITS, len(names)), 0.1)
    for forms, language in zip(texts, languages):
        if language in names:
            np.add.at(counts[:, names.index(language)], forms[:, 0], 1)
    model.languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)
    model.languages[counts.sum(axis=1) < 5] = 0  # rare words say little and cost certainty


def _best_cut(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap between two neighbouring logits that gives the best F1."""
    order = np.argsort(-logits)
    sorted_logits, hits = logits[order], np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(labels) + 1) + labels.sum())
    best = int(f1.argmax())
    below = sorted_logits[best + 1] if best + 1 < len(labels) else sorted_logits[best] - 1
    return float(sorted_logits[best] + below) / 2


def _calibrate(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray) -> None:
    """A threshold for each language, drawn to the common one where examples are few."""
    forms, per_row = np.concatenate(texts), np.array([len(t) for t in texts])
    logits, guessed = model.logits(forms, per_row), model.language(forms, per_row)
    common = _best_cut(logits, labels)
    model.thresholds = np.full(model.languages.shape[1], common)
    for language in range(len(model.thresholds)):
        mine = guessed == language
        toxic = int(labels[mine].sum())
        if 0 < toxic < mine.sum():
            trust = toxic / (toxic + 10)
            model.thresholds[language] = trust * _best_cut(logits[mine], labels[mine]) + (1 - trust) * common


def train_toxicity(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic",
                   lang_column: str = "lang", id_column: str = "doc_id", longest: int = LONGEST) -> ToxicityModel | None:
    """Fit a model on (id, text, toxic, lang); null when one of the classes is missing."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for forms, per_row in hashed_words(batch.column(0)):
                for part in np.split(forms, np.cumsum(per_row)[:-1]):
                    if len(part) <= longest:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([part.astype("<i4").tobytes()], pa.binary()), batch.column(1).slice(row, 1),
                             batch.column(2).slice(row, 1), batch.column(3).slice(row, 1)], ["forms", "toxic", "lang", "id"])
                    row += 1

    chosen = labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("toxic"),
                             F.coalesce(F.col(lang_column).cast("string"), F.lit("")).alias("lang"),
                             F.xxhash64(id_column).alias("id"))
    rows = chosen.mapInArrow(read, "forms binary, toxic int, lang string, id long").toPandas().sort_values(["id", "forms"])
    labels = rows["toxic"].to_numpy()
    if len(set(labels)) < 2:
        return None
    width = 1 + len(PREFIXES)
    texts = [np.frombuffer(forms, "<i4").reshape(-1, width) for forms in rows["forms"]]
    rng = np.random.default_rng(7)
    held = np.zeros(len(texts), bool)
    for label in (0, 1):  # a quarter of each class calibrates
        held[np.flatnonzero(labels == label)[3::4]] = True
    learn, check = np.flatnonzero(~held), np.flatnonzero(held)
    train = [texts[i] for i in learn]
    model = _initial(train, labels[learn], rng)
    _train(model, train, labels[learn], rng)
    _learn_languages(model, texts, rows["lang"].tolist())
    enough = labels[check].sum() >= 1 and (labels[check] == 0).any()
    _calibrate(model, *((([texts[i] for i in check]), labels[check]) if enough else (texts, labels)))
    return model


def sample_labels(labels: DataFrame, allowed: Column, id_column: str = "doc_id", label_column: str = "toxic",
                  examples: int = EXAMPLES) -> DataFrame:
    """At most ``examples`` labelled ids a class, chosen by a hash of the id."""
    usable = labels.filter(allowed & F.col(label_column).isin(0, 1)).select(id_column, label_column)
    parts = [usable.filter(F.col(label_column) == label).orderBy(F.xxhash64(id_column), id_column).limit(examples)
             for label in (0, 1)]
    return parts[0].unionByName(parts[1])


def fit_on(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, id_column: str = "doc_id",
           text_column: str = "text", label_column: str = "toxic", lang_column: str = "lang",
           examples: int = EXAMPLES) -> ToxicityModel | None:
    """Train on a sample of the documents that ``labels`` marks and ``allowed``, a condition on the id, admits."""
    sample = sample_labels(labels, F.lit(True) if allowed is None else allowed, id_column, label_column, examples)
    texts = docs.select(id_column, F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    # At most two numbers for each example and class, so the sample can go to every task.
    labelled = texts.join(F.broadcast(sample), id_column)
    return train_toxicity(labelled, "text", label_column, "lang", id_column)


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text",
                   keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` with ``score`` and ``predicted``, 1 from the threshold on."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(len(batch))] if shared.value is None else [
                shared.value.scores(*words) for words in hashed_words(batch.column(0))]
            scores = np.concatenate(parts) if parts else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(scores, pa.float64()), pa.array(scores >= THRESHOLD).cast(pa.int32())],
                [*[f"c{i}" for i in range(len(keep))], "score", "predicted"])

    chosen = docs.select(F.col(text_column).cast("string").alias("scored"), *[docs[c].alias(f"c{i}") for i, c in enumerate(keep)])
    fields = ", ".join(f"c{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep))
    scored = chosen.mapInArrow(score, f"{fields}, score double, predicted int")
    return scored.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(keep)], "score", "predicted")


def drop_toxic(docs: DataFrame, model: ToxicityModel | None, text_column: str = "text") -> DataFrame:
    """``docs`` without the rows that the model calls toxic, all columns unchanged."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    scored = score_toxicity(docs.toDF(*names), model, names[docs.columns.index(text_column)], tuple(names))
    return scored.filter("predicted = 0").select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])
