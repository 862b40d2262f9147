"""End-to-end tests for the corpus pipeline and its stages."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from tests.llm.corpus import create_documents_df, read_rows
from tillbook.llm.simhash import fingerprint


def test_applies_every_stage(spark, corpus_dir, monkeypatch):
    stage_inputs = []

    def capture_input(apply_stage):
        def wrapper(spark, docs, sf_dir):
            stage_inputs.append(docs.toArrow().to_pylist())
            return apply_stage(spark, docs, sf_dir)

        return wrapper

    stages = [
        (name, capture_input(apply_stage))
        for name, apply_stage in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, corpus_dir).collect()
    raw, filtered, exact_deduped, near_deduped, mixed = (
        [doc["doc_id"] for doc in docs] for docs in stage_inputs
    )
    originals = {doc["doc_id"]: doc for doc in stage_inputs[0]}
    assert all(doc == originals[doc["doc_id"]] for docs in stage_inputs for doc in docs)
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )

    labels = read_rows(corpus_dir, "labels")
    assert sum(
        (row["doc_id"] in filtered) != row["quality"] for row in labels
    ) <= 0.02 * len(labels)
    assert len(exact_deduped) == len(
        {"".join(originals[doc_id]["text"].split()) for doc_id in filtered}
    )
    fingerprints = [
        fingerprint(originals[doc_id]["text"].encode(), 4) % 2**64
        for doc_id in near_deduped
    ]
    assert all(
        (a ^ b).bit_count() > 4
        for n, a in enumerate(fingerprints)
        for b in fingerprints[:n]
    )
    assert max(Counter(mixed).values()) in (2, 3)
    assert Counter(chunk.doc_id for chunk in chunks if chunk.start == 0) == Counter(
        mixed
    )
    token_counts = Counter()
    for chunk in chunks:
        token_counts[chunk.doc_id, chunk.copy] += chunk.length
    assert len(token_counts) == len(mixed)
    assert all(
        token_counts[chunk.doc_id, chunk.copy] == chunk.doc_tokens for chunk in chunks
    )


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    create_documents_df(spark, [(n, "text") for n in range(4)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    applied = []

    def run_with_filters(*conditions: str) -> list:
        def make_filter(condition: str):
            return lambda spark, docs, sf_dir: applied.append(condition) or docs.where(
                condition
            )

        stages = [
            (f"stage_{n}", make_filter(condition))
            for n, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work").collect()

    failing_condition = "IF(doc_id = 3, raise_error('stopped'), TRUE)"
    with pytest.raises(PySparkException, match="stopped"):
        run_with_filters("doc_id > 0", failing_condition)
    assert sorted(
        row.doc_id for row in run_with_filters("doc_id > 0", "doc_id < 3")
    ) == [1, 2]
    assert applied == ["doc_id > 0", failing_condition, "doc_id < 3"]


@pytest.mark.parametrize(
    ("rows", "packed_ids"),
    [
        ([], set()),
        (
            [(None, "a b"), (2, "c " * 100_000), (3, "d e f"), (3, "d e f")],
            {None, 2, 3},
        ),
    ],
)
def test_handles_empty_and_edge_case_corpora(spark, tmp_path, rows, packed_ids):
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels_df = spark.createDataFrame([(2, None)], "doc_id long, quality int")
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {chunk.doc_id for chunk in chunks} == packed_ids
