"""Text quality classifier using averaged embeddings of hashed words and character n-grams.

The model follows Joulin et al., "Bag of Tricks for Efficient Text Classification", 2016. A text's
feature vectors are mean-pooled and passed through a linear layer and a softmax over labels 0 and 1.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from meterline.llm.batches import PaddedTexts, list_array, map_text_batches
from meterline.llm.frames import materialize
from meterline.llm.sampling import sample_per_label
from meterline.sources.tables import read_table, write_table

_NGRAM_ORDERS = (2, 3, 4)
_BUCKET_BITS = 17
# Mean pooling ignores word order, so consecutive duplicate words get a dedicated embedding.
_REPETITION_FEATURE_INDEX = 1 << _BUCKET_BITS
_NUM_FEATURES = _REPETITION_FEATURE_INDEX + 1


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for ``steps`` total SGD updates on up to ``examples_per_label`` texts per label."""

    examples_per_label: int = 2500
    dimensions: int = 8
    steps: int = 30_000
    learning_rate: float = 1.0
    seed: int = 0


@dataclass(frozen=True)
class QualityClassifier:
    """Model with one ``embeddings`` row per hashed feature and one ``output`` column per label."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite ``score``, the predicted probability of label 1.

        Each row is scored independently using only its full text, so duplicate rows are preserved
        and empty input gives empty output. Null text is scored as an empty string.
        """
        # The output layer is linear, so apply it once per feature instead of once per text.
        log_odds = self.embeddings @ (self.output[:, 1] - self.output[:, 0])

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            totals = np.zeros(len(texts))
            counts = np.zeros(len(texts))
            for features, offsets in _extract_features(texts):
                lengths = np.diff(offsets)
                starts = offsets[:-1][lengths > 0]
                totals[lengths > 0] += np.add.reduceat(
                    log_odds.take(features), starts, dtype=float
                )
                counts += lengths
            return pa.array((1 + np.tanh(totals / counts / 2)) / 2)

        return docs.withColumn(
            "score", map_text_batches(predict_probabilities, "double")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row table."""
        write_table(spark.createDataFrame(_serialize_model(self)), path)


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityClassifier:
    """Train on ``labels`` (``doc_id`` and ``quality``, 0 or 1) and the matching full texts.

    Sampling and feature extraction are distributed. Stochastic gradient descent then runs in a
    single task, sampling each label in proportion to its frequency in ``labels``. Invalid label
    values, null ids and labels with no matching document are ignored, and duplicate rows count
    once. With no training data, every score is 0.5.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    valid_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
    sample = sample_per_label(
        valid_labels, "quality", col("doc_id"), config.examples_per_label
    )

    def fit(examples: pa.Table) -> pa.Table:
        sorted_examples = examples.sort_by(
            [("quality", "ascending"), ("rank", "ascending")]
        )
        return _serialize_model(_fit_sgd(sorted_examples, config))

    feature_bag = map_text_batches(
        _build_feature_bags, "features array<int>, shares array<float>"
    )
    model_rows = (
        docs.select("doc_id", "text")
        .join(materialize(sample).as_lookup(), "doc_id")
        .groupBy("quality", "rank", "population")
        .agg(F.min("text").alias("text"))
        .select("quality", "rank", "population", feature_bag.alias("bag"))
        .select("quality", "rank", "population", "bag.*")
        .groupBy()
        .applyInArrow(fit, "embeddings binary, output binary")
        .collect()
    )
    if not model_rows:
        return QualityClassifier(
            np.zeros((_NUM_FEATURES, 1), np.float32), np.zeros((1, 2), np.float32)
        )
    return _deserialize_model(*model_rows[0])


def load_quality_classifier(spark: SparkSession, path: str) -> QualityClassifier:
    """Load the model saved at ``path`` to score other corpora without retraining."""
    return _deserialize_model(
        *read_table(spark, path).select("embeddings", "output").first()
    )


def _serialize_model(model: QualityClassifier) -> pa.Table:
    return pa.table({name: [layer.tobytes()] for name, layer in vars(model).items()})


def _deserialize_model(embeddings: bytes, output: bytes) -> QualityClassifier:
    return QualityClassifier(
        np.frombuffer(embeddings, np.float32).reshape(_NUM_FEATURES, -1),
        np.frombuffer(output, np.float32).reshape(-1, 2),
    )


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield flattened feature indices and per-text offsets for each feature type."""
    padded = PaddedTexts(texts)
    hashes, offsets = padded.word_hashes()
    is_repeat = np.zeros(len(hashes) + 1, bool)
    is_repeat[1:-1] = hashes[1:] == hashes[:-1]
    is_repeat[offsets] = False
    yield np.where(
        is_repeat[:-1],
        _REPETITION_FEATURE_INDEX,
        (hashes >> 64 - _BUCKET_BITS).view(np.int64),
    ), offsets
    for ngram_buckets in padded.gram_buckets(_NGRAM_ORDERS, _BUCKET_BITS):
        yield ngram_buckets, padded.bounds


def _build_feature_bags(texts: pa.Array) -> pa.Array:
    """Return each text's distinct features and their relative frequencies."""
    feature_groups = list(_extract_features(texts))
    features = []
    frequencies = []
    for row in range(len(texts)):
        row_features = np.concatenate(
            [ids[offsets[row] : offsets[row + 1]] for ids, offsets in feature_groups]
        )
        unique_features, counts = np.unique(
            row_features.astype(np.int32), return_counts=True
        )
        features.append(unique_features)
        frequencies.append((counts / len(row_features)).astype(np.float32))
    return pa.StructArray.from_arrays(
        map(list_array, (features, frequencies)), ["features", "shares"]
    )


def _fit_sgd(examples: pa.Table, config: TrainingConfig) -> QualityClassifier:
    """Minimise cross-entropy with per-example SGD, decaying the learning rate linearly to 0."""
    features = examples["features"].to_numpy()
    frequencies = examples["shares"].to_numpy()
    labels = examples["quality"].to_numpy()
    weights = examples["population"].to_numpy() / np.bincount(labels)[labels]
    rng = np.random.default_rng(config.seed)
    # Zero-initialise the embeddings so that features unseen in training add nothing to the logits.
    embeddings = np.zeros((_NUM_FEATURES, config.dimensions), np.float32)
    output = rng.standard_normal((config.dimensions, 2), np.float32)
    sample_indices = rng.choice(len(labels), config.steps, p=weights / weights.sum())
    for step, row in enumerate(sample_indices):
        vectors = embeddings.take(features[row], axis=0)
        hidden = frequencies[row] @ vectors
        logits = hidden @ output
        gradient = np.exp(logits - logits.max())
        gradient /= gradient.sum()
        gradient[labels[row]] -= 1
        gradient *= config.learning_rate * (1 - step / config.steps)
        embeddings[features[row]] = vectors - np.outer(
            frequencies[row], output @ gradient
        )
        output -= np.outer(hidden, gradient)
    return QualityClassifier(embeddings, output)
