"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams.

Trained with FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches").
Per-coordinate learning rates let the model learn rare insults as quickly as common ones, and L1
regularization keeps all but a few thousand weights at exactly zero.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, pmod, xxhash64

from meterhouse.llm.documents import restore_original_columns, to_working_rows
from meterhouse.llm.groups import store
from meterhouse.llm.words import chunks, combine_hashes, hash_words, map_chunks

# Words and pairs hash to separate ranges, so rare words do not collide with the many pairs.
# The last feature is the intercept. The feature count bounds the size of every model.
HASH_BITS = 22
NUM_FEATURES = 2 * 2**HASH_BITS + 1

# Word distances used for pair features: bigrams, and skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
PAIR_FEATURE_VALUE = 0.25

THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-proximal hyperparameters. The learning rate is `alpha / (beta + sqrt(sum(grad**2)))`.

    At most `max_rows` labelled documents are sampled by a hash of their id. They are partitioned
    across parallel learners, about `rows_per_learner` each, whose weights are then averaged.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 2.5
    l2: float = 0.0
    epochs: int = 3
    max_rows: int = 50_000
    rows_per_learner: int = 10_000


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: the non-zero `weights` and their feature indices (`coordinates`)."""

    coordinates: np.ndarray
    weights: np.ndarray

    @staticmethod
    def from_table(weights: DataFrame) -> "ToxicityModel":
        """Build a model from the `coordinate` and `weight` columns of `fit_toxicity_weights`."""
        table = weights.toArrow()
        return ToxicityModel(table["coordinate"].to_numpy(), table["weight"].to_numpy())


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, float]]:
    """Yield each text's sorted, distinct feature indices and its length normalization factor."""
    words = hash_words(texts)
    shift = 64 - HASH_BITS
    unigrams = (words.values >> shift).astype(np.int32)
    pairs = {}
    for distance in PAIR_DISTANCES:
        hashes = combine_hashes(
            words.values[:-distance], words.values[distance:], np.uint64(distance > 1)
        )
        pairs[distance] = (hashes >> shift).astype(np.int32) + 2**HASH_BITS
    intercept = np.array([NUM_FEATURES - 1], np.int32)
    for start, count in zip(words.starts.tolist(), words.counts.tolist()):
        text_pairs = [
            hashed[start : start + max(count - offset, 0)]
            for offset, hashed in pairs.items()
        ]
        indices = np.sort(
            np.concatenate([unigrams[start : start + count], *text_pairs, intercept])
        )
        yield indices[np.append(True, indices[1:] != indices[:-1])], (
            300 / (count + 30)
        ) ** 0.25


def _feature_values(indices: np.ndarray, scale: float) -> np.ndarray:
    values = np.where(
        indices < 2**HASH_BITS,
        np.float32(scale),
        np.float32(scale * PAIR_FEATURE_VALUE),
    )
    values[-1] = 1
    return values


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


def _run_ftrl(
    examples: list[tuple[np.ndarray, float, int]], config: TrainingConfig
) -> pa.RecordBatch:
    """Train one learner and return its non-zero weights. `z` and `n` are named as in the paper."""

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        thresholded = z - np.clip(z, -config.l1, config.l1)
        return -thresholded / ((config.beta + np.sqrt(n)) / config.alpha + config.l2)

    all_z = np.zeros(NUM_FEATURES, np.float32)
    all_n = np.zeros(NUM_FEATURES, np.float32)
    for _ in range(config.epochs):
        for indices, scale, label in examples:
            values, z, n = (
                _feature_values(indices, scale),
                all_z[indices],
                all_n[indices],
            )
            weights = compute_weights(z, n)
            gradient = (_sigmoid((weights * values).sum()) - label) * values
            new_n = n + gradient**2
            sigma = (np.sqrt(new_n) - np.sqrt(n)) / config.alpha
            all_z[indices], all_n[indices] = z + gradient - sigma * weights, new_n
    active = np.flatnonzero((all_z > config.l1) | (all_z < -config.l1))
    weights = compute_weights(all_z[active], all_n[active]).astype(np.float64)
    return pa.record_batch({"coordinate": active, "weight": weights})


def fit_toxicity_weights(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Fit on `labels` (`doc_id`, `toxic`) and return the non-zero weights (`coordinate`, `weight`).

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic.
    Only one text is used per duplicate id. The result does not depend on partitioning.
    """
    doc_labels = labels.select(
        col("doc_id").cast("long"),
        (col("toxic").cast("int") > 0).cast("int").alias("label"),
    )
    doc_labels = (
        doc_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = (
        doc_labels.withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.max_rows)
    )
    training_labels = store(sampled_labels, "training-labels")
    num_learners = math.ceil(training_labels.count() / config.rows_per_learner) or 1

    def train_learner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = {}
        for chunk in chunks(batches):
            labelled = zip(_extract_features(chunk["text"]), chunk["label"].to_pylist())
            examples.update(
                zip(chunk["draw"].to_pylist(), ((*x, y) for x, y in labelled))
            )
        yield _run_ftrl([examples[id_hash] for id_hash in sorted(examples)], config)

    texts = to_working_rows(docs).join(broadcast(training_labels), "doc_id")
    texts = texts.groupBy("draw", "label").agg(F.max("text").alias("text"))
    assigned = texts.withColumn("learner", pmod("draw", lit(num_learners)))
    weights = assigned.groupBy("learner").applyInArrow(
        train_learner, "coordinate long, weight double"
    )
    return weights.groupBy("coordinate").agg(
        (F.sum("weight") / num_learners).alias("weight")
    )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Run `fit_toxicity_weights` and collect the result into a model to broadcast for scoring."""
    return ToxicityModel.from_table(fit_toxicity_weights(docs, labels, config))


def toxicity(spark: SparkSession, model: ToxicityModel, text: Column | str) -> Column:
    """Return the probability that a non-null text is toxic, or 0 if the model has no weights."""
    if not len(model.weights):
        return lit(0.0)
    broadcast_model = spark.sparkContext.broadcast((model.coordinates, model.weights))

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(NUM_FEATURES, np.float32)
        np.put(weights, *broadcast_model.value)

        def score_chunk(texts: pa.Array) -> pa.Array:
            margins = (
                (weights[indices] * _feature_values(indices, scale)).sum()
                for indices, scale in _extract_features(texts)
            )
            return pa.array(map(_sigmoid, margins), pa.float64())

        yield from (map_chunks(score_chunk, texts) for texts in batches)

    return score_udf(text)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` (0 to 1) and `predicted` (1 if `score >= threshold`) for every row.

    The score depends only on the full text, so identical texts and duplicate rows score the same.
    Null texts and texts without words get the model's base rate. Empty input returns no rows.
    """
    score = toxicity(docs.sparkSession, model, "text").alias("score")
    scored = to_working_rows(docs).select("doc_id", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, keeping all columns, without a shuffle."""
    score = toxicity(docs.sparkSession, model, "text")
    return restore_original_columns(
        to_working_rows(docs).where(score < threshold), docs
    )
