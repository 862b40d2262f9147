"""A quality classifier based on supervised subword embeddings (Joulin et al., 2017).

Words and character n-grams are hashed into an embedding table. A document's embeddings are
mean-pooled and passed through a softmax layer to get label probabilities. The model is trained by
stochastic gradient descent on a bounded sample, and then scores every document in a single scan.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.cluster.scratch import scratch_scope, stage
from tillbook.llm.documents import (
    STRETCH,
    nest_rows,
    text_or_empty,
    unnest_rows,
    word_stretches,
)
from tillbook.llm.workers import map_texts

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_REPEATED_WORD_HASH = crc32(b"<the same word again>")
# The initial bias favours label 1, so a model trained on no examples rejects nothing.
_INITIAL_BIAS = (0.0, 1.0)
# Initial AdaGrad accumulator. Damps updates so a bucket seen only once cannot memorise its document.
_INITIAL_INERTIA = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample holds at most ``max_documents`` untruncated texts, totalling at most ``max_bytes``.
    These limits and the ``2 ** bucket_bits`` embeddings bound memory usage during training.
    """

    max_documents: int = 4_000
    max_bytes: int = 24 * 1024**2
    bucket_bits: int = 18
    longest_gram: int = 4
    dimensions: int = 8
    steps: int = 8_000
    embedding_rate: float = 100.0
    output_rate: float = 0.01
    seed: int = 0

    def features(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the hash buckets of all words and character n-grams in UTF-8 text, in chunks.

        A word that repeats the previous word is mapped to a shared sentinel hash.
        """
        for hashes in chain(
            _iter_word_hashes(text), _iter_ngram_hashes(text, self.longest_gram)
        ):
            yield hashes >> (32 - self.bucket_bits)


@dataclass(frozen=True)
class QualityModel:
    """A fitted model, with the output layer folded into the embeddings.

    Mean pooling and the output layer are both linear, so scoring needs only one weight per bucket:
    its embedding's contribution to the log-odds of label 1.
    """

    training: TrainingConfig
    log_odds: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        """Return the probability of label 1 for the full UTF-8 text."""
        log_odds_sum, feature_count = 0.0, 0
        for buckets in self.training.features(text):
            log_odds_sum += self.log_odds.take(buckets).sum(dtype=np.float64)
            feature_count += len(buckets)
        return float(
            _softmax(np.array([0.0, log_odds_sum / feature_count + self.bias]))[1]
        )


def train_quality_model(
    docs_df: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Fit a model to the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Sampling uses a hash of the id, so it is deterministic. Null ids and other labels are ignored.
    Conflicting labels resolve to 0, and duplicate ids are deduplicated to the lexicographically
    smallest text. Null text is treated as empty. With no training examples, every score is 0.73.
    """
    sampled_labels_df = (
        labels.where(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64(F.lit(training.seed), "doc_id"))
        .orderBy("draw", "doc_id")
        .limit(training.max_documents)
    )
    examples = (
        docs_df.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .where(F.length("text") <= training.max_bytes)
        .groupBy("draw", "doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    with scratch_scope(docs_df.sparkSession):
        sample_df = _limit_by_bytes(stage(examples), training.max_bytes)
        rows = sorted(sample_df.select("draw", "doc_id", "text", "label").collect())
    return fit([(bytes(row.text), row.label) for row in rows], training)


def fit(
    examples: Sequence[tuple[bytes, int]], training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit a model to ``(text, label)`` pairs, sampling one random example per step.

    Sampling is class-balanced, so the minority class is learned as well as the majority class.
    Each bucket has its own decaying learning rate (AdaGrad), so that common n-grams do not
    dominate the few discriminative ones.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((2**training.bucket_bits, training.dimensions), np.float32)
    grad_sq_sums = np.full(len(embeddings), _INITIAL_INERTIA, np.float32)
    output_weights = rng.normal(0, training.dimensions**-0.5, (training.dimensions, 2))
    bias = np.array(_INITIAL_BIAS)
    feature_bags = [_bag_of_features(text, training) for text, _ in examples]
    labels = np.array([label for _, label in examples], int)

    sample_weights = 1 / np.bincount(labels)[labels]
    sampled_indices = (
        rng.choice(
            len(feature_bags), training.steps, p=sample_weights / sample_weights.sum()
        )
        if feature_bags
        else []
    )
    for index in sampled_indices:
        buckets, freqs = feature_bags[index]
        vectors = embeddings.take(buckets, axis=0)
        pooled = freqs @ vectors
        error = _softmax(pooled @ output_weights + bias)
        error[labels[index]] -= 1
        gradient = (output_weights @ error).astype(np.float32)
        grad_sq_sums[buckets] = updated_sums = grad_sq_sums.take(
            buckets
        ) + freqs**2 * (gradient @ gradient)
        step_sizes = training.embedding_rate * freqs / np.sqrt(updated_sums)
        embeddings[buckets] = vectors - np.outer(step_sizes, gradient)
        output_weights -= (
            training.output_rate * np.outer(pooled, error) / (1 + pooled @ pooled)
        )
        bias -= training.output_rate * error
    log_odds = embeddings @ (output_weights[:, 1] - output_weights[:, 0]).astype(
        np.float32
    )
    return QualityModel(training, log_odds, float(bias[1] - bias[0]))


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` for each document's full text. Null text is treated as empty."""
    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        text_or_empty(), lambda text: broadcast_model.value.score(text), pa.float64()
    )
    return docs_df.withColumn("score", score)


def drop_low_quality(
    docs_df: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows of ``docs_df`` that score at least ``min_score``, unchanged."""
    scored_df = score_quality(nest_rows(docs_df, text=F.col("text")), model)
    return unnest_rows(scored_df.where(F.col("score") >= min_score))


def _limit_by_bytes(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Keep examples in sampling order while their cumulative size is within ``max_bytes``.

    Only the text sizes, not the texts, are shuffled to the window's single partition.
    """
    cumulative_bytes = F.sum(F.length("text")).over(Window.orderBy("draw", "doc_id"))
    within_limit_df = examples.select("doc_id", cumulative_bytes.alias("bytes")).where(
        F.col("bytes") <= max_bytes
    )
    return examples.join(F.broadcast(within_limit_df), "doc_id", "left_semi")


def _iter_word_hashes(text: bytes) -> Iterator[np.ndarray]:
    overlap = []
    for words in word_stretches(text):
        hashes = np.fromiter(map(crc32, overlap + words), np.uint32)
        hashes[1:][hashes[1:] == hashes[:-1]] = _REPEATED_WORD_HASH
        yield hashes[len(overlap) :]
        overlap = words[-1:] or overlap


def _iter_ngram_hashes(text: bytes, max_n: int) -> Iterator[np.ndarray]:
    """Yield hashes of the character n-grams starting in each chunk, which may end in the next."""
    padded = f" {text.decode(errors='replace')} "
    for start in range(0, len(padded), STRETCH):
        chunk = padded[start : start + STRETCH + max_n - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for length in range(1, max_n):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
            )
        yield np.concatenate([hashes[:STRETCH] for hashes in ngram_hashes])


def _bag_of_features(
    text: bytes, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of ``text`` and their relative frequencies."""
    buckets, counts = np.unique(
        np.concatenate([*training.features(text)]), return_counts=True
    )
    return buckets, (counts / counts.sum()).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
