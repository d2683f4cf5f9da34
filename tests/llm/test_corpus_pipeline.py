"""The whole corpus pipeline, and the columns of registered corpus queries. All texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from tripspark.llm import queries

WORDS = [a + b for a in "ba ce di fo gu ka le mi no pu".split() for b in "ral ten sim lok vun".split()]


def stored(spark, folder, texts):
    """A folder with documents, whose columns have names that stages use themselves, and labels."""
    rows = [(i, t, "xx", None if i % 5 == 0 else "ab"[i % 2], len(t or ""), 7) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, drop int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("zorgle" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_all_stages(spark, tmp_path):
    draw = random.Random(8)
    texts = [" ".join(draw.choices(WORDS, k=60)) + (" zorgle" if i % 4 == 0 else "") for i in range(200)]
    copy, long = texts[1], " ".join(draw.choices(WORDS, k=30_000))
    stored(spark, str(tmp_path), [*texts, copy + " end", None, "", long])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert all(r.lossless and r.n_tokens == len(r.token_ids) for r in rows)
    assert not any(i % 4 == 0 for i in kept if i < 200)
    assert len(kept & {1, 200}) <= 1 and len(kept) > 90


def test_no_documents(spark, tmp_path):
    stored(spark, str(tmp_path), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    for query in (queries.document_shards, queries.token_round_trip, queries.document_toxicity, queries.document_languages, queries.exact_copy_groups):
        assert query(spark, str(tmp_path)).collect() == []
