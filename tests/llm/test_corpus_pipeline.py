"""The corpus pipeline over documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest


def test_stages_keep_clean_documents_only(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choice(["ka", "lo", "mi", "té"]) for _ in range(rng.randint(1, 5))) for _ in range(n))
    passage, text = say(30), say(120)
    rows = [(i, say(80), "en") for i in range(10)] + [
        (20, text, "en"), (21, text, "en"), (22, text + " " + say(2), None),
        (30, say(40) + " " + passage + " " + say(40), "en"), (40, None, "en"), (41, "1234 !", "en"), (42, "", None)]
    docs = [(i, t, lang, "own", len(t or "")) for i, t, lang in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long") \
         .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "token_ids"]
    assert sorted(r["doc_id"] for r in kept.collect()) == [*range(10), 20]


def test_texts_without_any_label_are_an_error(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    import corpus_pipeline

    docs = spark.createDataFrame([(i, "some text", None) for i in range(9)], "doc_id long, text string, lang string")
    with pytest.raises(ValueError, match="no language"):
        corpus_pipeline.keep_recognised(spark, docs, str(tmp_path))
    assert corpus_pipeline.keep_recognised(spark, docs.limit(0), str(tmp_path)).count() == 0
