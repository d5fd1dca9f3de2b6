"""Repeated and null ids, sites of two pages, and surrogates for many short addresses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kassa.llm import boilerplate, mixing, neighbours, queries, surrogates


def test_rows_that_repeat_an_id_are_all_found(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(60, 8)).astype(np.float32)
    ids = [i % 40 for i in range(60)]  # 20 ids occur twice, with different vectors
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(rows, F.col("vec_id") % 20 == 0, k=5).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(scores, -np.inf)
    want = sorted((ids[q], rank + 1, ids[b]) for q in range(60) if ids[q] % 20 == 0
                  for rank, b in enumerate(np.argsort(-scores[q])[:5]))
    assert sorted((r["query_id"], r["rank"], r["vec_id"]) for r in found) == want


def test_no_vectors_give_no_neighbours(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert neighbours.nearest(none, F.lit(True)).count() == 0


def test_mix_of_null_and_repeated_ids_ignores_partitioning(spark):
    docs = spark.createDataFrame([(None if i % 2 else i % 7, f"t{i} " * (1 + i % 9), "ab"[i % 3 > 0]) for i in range(400)],
                                 "doc_id long, text string, source string")
    draw = lambda df: sorted((r["source"], r["text"]) for r in mixing.mixed_documents(df).collect())
    assert draw(docs) == draw(docs.repartition(7, "text")) == draw(docs.orderBy(F.desc("text")))


def test_menu_of_a_site_with_two_pages_goes(spark):
    pages = spark.createDataFrame([(1, "http://a.org/1", "<p>Menu</p><p>one</p>"), (2, "http://a.org/2", "<p>Menu</p><p>two</p>"),
                                   (3, "http://b.org/", "<p>Menu</p>")], "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in boilerplate.clean_pages(pages).collect()} == {1: "one", 2: "two", 3: "Menu"}


def test_thousands_of_short_addresses_stay_distinct(spark):
    # Made-up addresses, some of which differ in punctuation or case alone.
    letters = "abcdefghijklmnopqrst"
    mails = [f"{a}{b}@{c}.{end}" for a in letters for b in letters for c in "xyzuv" for end in ("de", "fr")]
    mails += ["a.b@x.de", "ab.c@x.de", "a.bc@x.de"]
    docs = spark.createDataFrame([(i, f"to {mail} now") for i, mail in enumerate(mails)] + [(-1, "to AB@x.DE now")],
                                 "doc_id long, text string")
    new = {r["doc_id"]: r["text"].split()[1] for r in surrogates.replace_private(docs, "key").collect()}
    assert new[-1].lower() == new[mails.index("ab@x.de")] and new.pop(-1).endswith(".DE")
    assert len(set(new.values())) == len(mails) and not set(new.values()) & set(mails)
    assert all(new[i].rsplit(".")[-1] == mail.rsplit(".")[-1] for i, mail in enumerate(mails))


def test_surrogates_need_a_key(spark, monkeypatch):
    monkeypatch.delenv("SURROGATE_KEY", raising=False)
    with pytest.raises(ValueError, match="SURROGATE_KEY"):
        queries.documents_with_surrogates(spark, "unused")
