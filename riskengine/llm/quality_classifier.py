"""Score documents with a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed token n-grams and word-shape n-grams. Shapes generalize
to words unseen in training. Each feature is scaled by its log-count ratio between the two classes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskengine.llm.texts import (
    GOLDEN_GAMMA,
    TextBlock,
    byte_table,
    sorted_unique,
    make_text_udf,
)
from riskengine.operators.ranking import deduplicate_by_key
from riskengine.sources.scratch import ScratchScope, materialize

FEATURE_BITS = 20
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_NGRAMS = 8_000_000

# Minimum document frequency. Rarer n-grams would only memorize the training labels.
_MIN_TEXTS = 5
_CALIBRATION_STRIDE = 5

_TOKEN_NGRAMS, _SHAPE_NGRAMS = (1, 2), (2, 4)
_WORD, _PUNCTUATION = 1, 2
_TOKEN_KINDS = byte_table(
    lambda byte: (
        0
        if byte.isspace()
        else _WORD if byte.isalnum() or not byte.isascii() else _PUNCTUATION
    )
)
_CASES = np.frombuffer(
    byte_table(lambda byte: byte.isupper() + 2 * byte.isdigit()), np.uint8
)


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier: the log-odds of label 1 are `weights` dot a text's L2-normalized `ratios`, plus `bias`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, block: TextBlock) -> dict:
        text_idx, feature_idx = _ngram_sets(block)
        ratios = self.ratios[feature_idx]
        norms = np.sqrt(np.bincount(text_idx, ratios * ratios, len(block)))
        dot_products = np.bincount(
            text_idx, ratios * self.weights[feature_idx], len(block)
        )
        return {
            "score": _logistic(dot_products / np.where(norms > 0, norms, 1) + self.bias)
        }


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = MAX_TRAINING_ROWS,
    max_ngrams: int = MAX_TRAINING_NGRAMS,
) -> QualityModel:
    """Train a classifier to predict `labels` (`doc_id`, `label` 0 or 1) from document text alone.

    Training samples labeled documents in id-hash order, up to `max_rows` documents and `max_ngrams`
    n-grams in total. One fifth of the sample is held out to calibrate margins into probabilities.
    `cost` is the SVM C parameter, which trades off hinge loss against L2 regularization.

    Null ids, null or invalid labels and ids with conflicting labels are ignored. If an id has several
    texts, the one with the smallest hash is used. With no training examples, every score is 0.5.
    """
    examples, targets = _sample_training_data(docs, labels, max_rows, max_ngrams)
    holdout_mask = (
        np.arange(len(targets)) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    train_examples = [
        ngrams for ngrams, is_holdout in zip(examples, holdout_mask) if not is_holdout
    ]
    ratios = log_count_ratios(train_examples, targets[~holdout_mask])
    vectors = [(ngrams, _l2_normalize(ratios[ngrams])) for ngrams in train_examples]
    weights, bias = fit_hinge_loss(vectors, targets[~holdout_mask], len(ratios), cost)
    margins = [
        weights[examples[i]] @ _l2_normalize(ratios[examples[i]]) + bias
        for i in np.flatnonzero(holdout_mask)
    ]
    slope, intercept = _fit_platt_scaling(np.array(margins), targets[holdout_mask])
    return QualityModel(
        ratios, (slope * weights).astype(np.float32), slope * bias + intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability of label 1 given its full text.

    Null and empty texts are scored from the bias alone. Rows are scored independently, regardless
    of id. The model has a fixed size, set by `FEATURE_BITS`.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda block: broadcast_model.value.scores(block),
        "score double",
    )
    return docs.select("doc_id", score_udf("text")["score"].alias("score"))


def log_count_ratios(examples: Sequence[np.ndarray], targets: np.ndarray) -> np.ndarray:
    """Compute each n-gram's smoothed log-count ratio of class 1 to class 0."""
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for ngrams, label in zip(examples, targets):
        counts[label, ngrams] += 1
    is_frequent = counts.sum(axis=0) >= _MIN_TEXTS
    smoothed = counts[:, is_frequent] + 1
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(1 << FEATURE_BITS, np.float32)
    ratios[is_frequent] = np.log(likelihoods[1] / likelihoods[0])
    return ratios


def fit_hinge_loss(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 50,
) -> tuple[np.ndarray, float]:
    """Fit SVM weights and bias on sparse (indices, values) vectors by dual coordinate descent (Hsieh et al., 2008)."""
    weights, bias = np.zeros(num_features), 0.0
    signs = (2.0 * targets - 1).tolist()
    duals = [0.0] * len(vectors)
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_gradient = 0.0
        for i in rng.permutation(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = signs[i] * (float(weights.take(indices) @ values) + bias) - 1
            dual = min(
                max(duals[i] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            if step := (dual - duals[i]) * signs[i]:
                weights[indices] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < tolerance:
            break
    return weights, bias


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_ngrams: int
) -> tuple[list[np.ndarray], np.ndarray]:
    def extract_ngrams(block: TextBlock) -> dict:
        text_idx, feature_idx = _ngram_sets(block)
        offsets = np.searchsorted(text_idx, np.arange(len(block) + 1))
        return {
            "ngrams": pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32))
        }

    ngrams = make_text_udf(docs.sparkSession, extract_ngrams, "ngrams array<int>")(
        "text"
    )["ngrams"]
    sample_key = F.xxhash64("doc_id").alias("draw")
    with ScratchScope(docs.sparkSession):
        sampled_labels = materialize(
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(
                F.min("label").cast("int").alias("label"),
                F.max("label").alias("greatest"),
            )
            .filter("label = greatest")
            .join(docs.select("doc_id").distinct(), "doc_id", "semi")
            .select("doc_id", "label", sample_key)
            .orderBy("draw")
            .limit(max_rows)
        )
        texts = docs.select("doc_id", "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        texts = deduplicate_by_key(texts, ["doc_id"], [F.xxhash64("text")])
        sample = materialize(texts.select("draw", "label", ngrams.alias("ngrams")))
        sizes = sorted(sample.select("draw", F.size("ngrams")).collect())
        cutoff = np.searchsorted(
            np.cumsum([size for _, size in sizes]), max_ngrams, "right"
        )
        if cutoff < len(sizes):
            sample = sample.filter(F.col("draw") < sizes[cutoff].draw)
        table = sample.toArrow()
    order = np.argsort(table["draw"].to_numpy())
    examples = [row.values.to_numpy() for row in table["ngrams"]]
    return [examples[i] for i in order], table["label"].to_numpy()[order]


def _ngram_sets(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs as two parallel arrays."""
    tokens = block.words(_TOKEN_KINDS)
    text_idx = tokens.owners()
    hashes = block.hashes(tokens.starts, tokens.ends)
    # A word's shape encodes the character class of its first and last bytes, and whether it repeats
    # one of the previous two tokens.
    is_repeat = np.zeros(len(text_idx), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (hashes[lag:] == hashes[:-lag]) & (
            text_idx[lag:] == text_idx[:-lag]
        )
    word_shapes = (
        1
        + _CASES[block.data[tokens.starts]]
        + 3 * _CASES[block.data[tokens.ends - 1]]
        + 9 * is_repeat
    )
    shapes = np.where(
        block.mapped(_TOKEN_KINDS)[tokens.starts] == _WORD,
        word_shapes.astype(np.uint64),
        ~hashes,
    )

    pairs = []
    text_prefix = text_idx.astype(np.uint64) << FEATURE_BITS
    for token_codes, ngram_sizes in ((hashes, _TOKEN_NGRAMS), (shapes, _SHAPE_NGRAMS)):
        rolling_hashes = np.zeros(len(token_codes) + 1, np.uint64)
        for n in range(1, max(ngram_sizes) + 1):
            rolling_hashes = (rolling_hashes[:-1] + token_codes[n - 1 :]) * GOLDEN_GAMMA
            if n in ngram_sizes:
                in_same_text = text_idx[: len(rolling_hashes)] == text_idx[n - 1 :]
                pairs.append(
                    (text_prefix[n - 1 :] | rolling_hashes >> (64 - FEATURE_BITS))[
                        in_same_text
                    ]
                )
    distinct_pairs = sorted_unique(np.concatenate(pairs)).view(np.int64)
    return distinct_pairs >> FEATURE_BITS, distinct_pairs & (1 << FEATURE_BITS) - 1


def _l2_normalize(values: np.ndarray) -> np.ndarray:
    return values / (np.linalg.norm(values) or 1)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the Platt slope and intercept, lightly regularized towards 1 and 0 for stability on small samples."""
    design = np.column_stack([margins, np.ones(len(margins))])
    prior, l2_penalty = np.array([1.0, 0.0]), 0.5
    # The logistic loss has curvature at most 1/4, so steps using this Hessian bound cannot overshoot.
    inv_hessian = np.linalg.inv(design.T @ design / 4 + l2_penalty * np.eye(2))
    coefs = prior
    for _ in range(500):
        coefs = coefs - inv_hessian @ (
            design.T @ (_logistic(design @ coefs) - targets)
            + l2_penalty * (coefs - prior)
        )
    return float(coefs[0]), float(coefs[1])
