"""The pipeline's stages keep and drop rows by their own texts, also if ids are missing or shared."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "bcdfgklm" for b in ("a", "e", "i", "o", "un", "ar")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture
def corpus(spark, tmp_path):
    """Good, short and contaminated texts, each once without an id and once with the id of another text."""
    rng = random.Random(3)
    passage = prose(rng, 40)
    good = [(i, prose(rng, 80)) for i in (1, 2, 3, None, None)]
    short = [(None, "two words"), (1, "also short")]
    leaked = [(None, prose(rng, 40) + " " + passage), (2, passage + " " + prose(rng, 60))]
    rows = [(i, t, "en", "s", len(t)) for i, t in good + short + leaked] + [(None, None, None, None, None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path), {t for _, t in good}, {t for _, t in leaked}


def test_stages_judge_each_row_by_its_own_text(spark, corpus):
    folder, good, leaked = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ruled = corpus_pipeline.apply_quality_rules(spark, docs, folder)
    assert sorted(r["text"] for r in ruled.collect()) == sorted(good | leaked)
    clean = corpus_pipeline.drop_contaminated(spark, docs, folder)
    assert {r["text"] for r in clean.collect()} == good | {"two words", "also short", None}
    assert clean.count() == docs.count() - 2


def test_whole_run(spark, corpus, tmp_path):
    folder, good, _ = corpus
    result = corpus_pipeline.run(spark, folder).collect()
    # One and a half times all words: every text at least once, one of them cut.
    assert {r["text"] for r in result if r["text"] in good} == good
    assert sum(len(r["text"].split()) for r in result) == 600
    assert all(0 <= r["shard"] < 8 for r in result)
    spark.createDataFrame([], COLUMNS).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
