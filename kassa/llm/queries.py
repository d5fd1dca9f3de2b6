"""The corpus operators applied to a folder of tables, each over whole tables and whole texts.

Every function takes the session and the folder that holds ``documents.parquet``
and the other tables, and returns one row per document (per page, or per query and neighbour).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import (boilerplate, bpe, exact_dedup, lm_scoring, merkle, mixing, neighbours, ngram_join, resampling,
                       secret_scan, sharding, surrogates, toxicity)
from kassa.llm.storage import corpus_table

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SURROGATE_KEY_VARIABLE = "SURROGATE_KEY"


def _fold(modulus: int) -> Column:
    """True for the documents of fold 1 of ``modulus``, which are kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == 1


def load_ranks(folder: str | None = None) -> dict[bytes, int]:
    """The multilingual byte-level vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a classifier trained on two thirds of the labelled ones."""
    docs = corpus_table(spark, root, "documents")
    model = toxicity.fit_on(docs, corpus_table(spark, root, "labels"), ~_fold(3))
    return toxicity.score_toxicity(docs, model).select("doc_id", _fold(3).alias("held_out"), "score", "predicted")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of every document's encoding, and of the bytes decoded from it."""
    return bpe.encode_documents(corpus_table(spark, root, "documents"), load_ranks(), with_ids=False)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every document under a model of four fifths of them."""
    return lm_scoring.score_documents(corpus_table(spark, root, "documents"), _fold(5))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of texts that are equal but for white space, and which one stays."""
    return exact_dedup.duplicate_groups(corpus_table(spark, root, "documents"))


def pages_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """The text of every web page without the lines its site repeats."""
    return boilerplate.clean_pages(corpus_table(spark, root, "pages"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents linked by 3-word shingle sets of at least 0.9 Jaccard similarity."""
    return ngram_join.near_duplicates(corpus_table(spark, root, "documents"), n=3, percent=90)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources by weight takes from every document."""
    mixed = mixing.mix(corpus_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(corpus_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its private data replaced, by the secret key in SURROGATE_KEY."""
    key = os.environ.get(SURROGATE_KEY_VARIABLE)
    if not key:
        raise ValueError(f"set {SURROGATE_KEY_VARIABLE} to a secret: whoever knows it can recompute the surrogates")
    return surrogates.replace_private(corpus_table(spark, root, "documents"), key)


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal bytes."""
    shards = sharding.kd_shards(corpus_table(spark, root, "documents"))
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def verified_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The Merkle manifest of the documents, and whether each still leads to its root.

    For a third of the documents the text is checked as if somebody had lower-cased its letters A to Z.
    """
    docs = corpus_table(spark, root, "documents")
    rest = ["doc_id", "source", "lang", "n_chars"]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = merkle.leaf_digest(*rest, F.translate("text", capitals, capitals.lower()))
    leaves = docs.select("doc_id", "lang", merkle.leaf_digest(*rest, "text").alias("leaf"),
                         F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, altered).alias("altered"))
    held = merkle.manifest(leaves, "lang", "doc_id")
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    checked = held.withColumn("folded_root", merkle.folded(F.coalesce("altered", "leaf"), F.col("steps")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                          (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the longer documents, drawn by how much they resemble the benchmark's texts."""
    return resampling.resample(corpus_table(spark, root, "documents"), corpus_table(spark, root, "benchmark"))


def secrets_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds passwords, keys and tokens."""
    found = secret_scan.find_secrets(corpus_table(spark, root, "documents"))
    basic = ("assign", "access", "hex")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in basic],
                        F.sha2(secret_scan.written_spans(of(*basic)), 256).alias("base_sha256"),
                        secret_scan.written_spans(F.col("spans")).alias("spans"))
