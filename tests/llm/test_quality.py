"""Tests for the quality classifier and its held-out accuracy. Low-quality samples are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, prose, read_rows
from tillbook.llm import quality, queries
from tillbook.llm.documents import STRETCH
from tillbook.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    score_quality,
    train_quality_model,
)

FAST_TRAINING_CONFIG = TrainingConfig(steps=300)


def junk(random: Random, words: int) -> str:
    return prose(random, words).upper().replace(" ", "!!! ")


@pytest.fixture
def fitted_to(monkeypatch) -> list:
    """Capture the training examples passed to each ``quality.fit`` call."""
    samples, original_fit = [], quality.fit
    monkeypatch.setattr(
        quality, "fit", lambda *args: samples.append(args[0]) or original_fit(*args)
    )
    return samples


def test_held_out_accuracy(spark, corpus_dir, fitted_to):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(corpus_dir, "labels")}
    rows = queries.quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_rows(corpus_dir, "documents"))
    for row in rows:
        assert row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)

    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert [len(sample) for sample in fitted_to] == [len(labels) - len(held_out)]
    assert np.mean([row.predicted for row in held_out if labels[row.doc_id]]) >= 0.98
    assert np.mean([row.predicted for row in held_out if not labels[row.doc_id]]) <= 0.1


def test_handles_edge_case_rows(spark):
    random = Random(0)
    rows = [(n, (prose if n % 2 else junk)(random, 60)) for n in range(40)]
    label_rows = [(n, n % 2) for n in range(40)] + [
        (None, 1),
        (50, None),
        (51, 7),
        (1, 1),
        (99, 0),
    ]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int")
    junk_after_prose = f"{prose(random, 50_000)} {junk(random, 150_000)}"
    edge_cases = [
        (50, None),
        (51, ""),
        (None, rows[1][1]),
        rows[1],
        (52, junk_after_prose),
    ]
    docs = create_documents_df(spark, rows + edge_cases).selectExpr(
        "*", "'own' AS score"
    )

    model = train_quality_model(docs, labels_df, training=FAST_TRAINING_CONFIG)
    scores = {row.doc_id: row.score for row in score_quality(docs, model).collect()}
    assert scores[50] == scores[51] and scores[None] == scores[1] and scores[52] < 0.5
    assert all((scores[n] >= 0.7) == n % 2 for n in range(40))

    filtered_df = drop_low_quality(docs, model, 0.7)
    assert filtered_df.columns == docs.columns
    assert {(row.doc_id, row.score) for row in filtered_df.collect()} == {
        (doc_id, "own") for doc_id, score in scores.items() if score >= 0.7
    }


@pytest.mark.parametrize(
    "text",
    [
        prose(Random(0), STRETCH // 2),
        "again " * STRETCH,
        "é" * (STRETCH - 1),
        f"a{' ' * 10**6}a",
    ],
    ids=["prose", "one word repeated", "one long word", "a long gap"],
)
def test_chunking_long_text_preserves_features(text, monkeypatch):
    chunked = np.concatenate([*FAST_TRAINING_CONFIG.features(text.encode())])
    monkeypatch.setattr(quality, "STRETCH", 10**9)
    monkeypatch.setattr(
        quality, "word_stretches", lambda full_text: [full_text.split()]
    )
    unchunked = np.concatenate([*FAST_TRAINING_CONFIG.features(text.encode())])
    assert np.array_equal(np.sort(chunked), np.sort(unchunked))
    assert len(chunked) == len(text.split()) + sum(len(text) + 2 - n for n in range(4))


def test_training_sample_is_bounded_and_deterministic(spark, fitted_to):
    docs = create_documents_df(spark, [(n, f"{n:010}") for n in range(50)])
    labels_df = spark.range(500).selectExpr("id AS doc_id", "id % 2 AS quality")
    for df, max_bytes in ((docs, 10**6), (docs.repartition(5), 10**6), (docs, 35)):
        config = TrainingConfig(max_documents=9, max_bytes=max_bytes, steps=1)
        train_quality_model(df, labels_df, training=config)
    assert len(fitted_to[0]) == 9
    assert fitted_to[1:] == [fitted_to[0], fitted_to[0][:3]]


def test_deduplicates_training_examples_by_doc_id(spark, fitted_to):
    docs = create_documents_df(
        spark, [(0, f"copy {n}") for n in range(200)] + [(1, "one"), (2, "two")]
    )
    labels_df = spark.range(3).selectExpr("id AS doc_id", "id % 2 AS quality")
    train_quality_model(
        docs, labels_df, training=TrainingConfig(max_documents=3, steps=1)
    )
    assert sorted(fitted_to[0]) == [(b"copy 0", 0), (b"one", 1), (b"two", 0)]


def test_accepts_all_documents_when_training_set_is_empty(spark):
    docs = create_documents_df(spark, [])
    model = train_quality_model(
        docs, spark.createDataFrame([], "doc_id long, quality int")
    )
    assert model.score(b"\xff anything") == pytest.approx(0.73, abs=0.01)
    assert score_quality(docs, model).collect() == []
