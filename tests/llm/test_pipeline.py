"""The corpus pipeline over the small tables."""

from __future__ import annotations

import os

import corpus_pipeline
from catalogforge.sources.staging import staged


def test_every_stage_hands_documents_on(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    columns, before = docs.columns, docs.count()
    odd = spark.createDataFrame([(10 ** 6, None, None, None, None), (10 ** 6 + 1, "12 !", "en", "s", 4)], docs.schema)
    docs = docs.union(odd).union(docs.limit(5))
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = staged(stage(spark, docs, small), "stage")
        counts.append(docs.count())
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    known, single, clean, mixed, tokens = counts
    assert known == before + 5 and single < before and clean <= single and mixed == tokens > 0


def test_unlabelled_documents_stay(spark):
    texts = ["Plain prose.", "Ещё текст", "12 !", "", None]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    rows = corpus_pipeline.keep_known_languages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r["doc_id"], r["lang"]) for r in rows] == [(0, None), (1, None)]


def test_copies_go_by_row_where_ids_are_shared_or_missing(spark):
    first, second, other = (" ".join(f"{word}{i}" for i in range(60)) for word in ("a", "b", "c"))
    rows = [(1, first), (7, f"{first} end"), (7, other), (None, second), (None, f"{second} end"), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r["doc_id"], r["text"].removesuffix(" end"))
            for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (7, other), (None, second), (None, "")], key=str)
