"""Document quality classifier using regularised quadratic discriminant analysis on text features.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and towards a diagonal target
(Friedman, JASA 1989). A bad document is modelled as a good one plus noise, so the good covariance is added to the bad
one. The bad class is then wider in every direction, and also captures kinds of outliers not seen in training.

Means and covariances are derived from sums, so they are computed over all labelled rows rather than a sample.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from kinfold.llm.columns import (
    MAX_BROADCAST_KEYS,
    append_struct_fields,
    record,
    make_text_udf,
    sanitize_text,
)
from kinfold.llm.ragged import (
    extract_byte_runs,
    build_character_table,
    to_code_points,
    matrix_to_list_array,
    offsets_to_row_indices,
    row_sums,
    to_utf8_bytes,
)
from kinfold.session import register_pickle_by_value

FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "punctuation_share",
    "symbol_share",
    "vocabulary_growth",
    "commonest_word_share",
    "stutter_share",
    "short_word_share",
    "repeated_line_share",
)
SYMBOL, UPPER, LOWER, DIGIT, SPACE, PUNCTUATION = range(6)
PROSE_PUNCTUATION = """.,;:?'"()-"""
SHORT_WORD_LENGTH = 3
# Added to the denominator of each ratio, so that one comma does not make a three-word text an outlier.
RATIO_SMOOTHING = 20


@dataclass(frozen=True)
class ClassDensity:
    """A Gaussian density weighted by its class prior. `whitener` is the inverse of the covariance's Cholesky factor."""

    mean: np.ndarray
    whitener: np.ndarray
    log_scale: float

    @classmethod
    def of(
        cls, mean: np.ndarray, covariance: np.ndarray, prior: float
    ) -> "ClassDensity":
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean,
            np.linalg.inv(factor),
            float(np.log(prior) - np.log(np.diag(factor)).sum()),
        )

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return `log_scale` minus half the squared Mahalanobis distance, omitting a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitener, features - self.mean)
        return self.log_scale - 0.5 * np.square(whitened).sum(axis=1)


@dataclass(frozen=True)
class QualityModel:
    """Densities of the bad and good classes. Empty if a class had no examples; texts with words then score `prior`."""

    densities: tuple[ClassDensity, ...]
    prior: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = extract_document_features(texts)
        has_words = features[:, FEATURE_NAMES.index("words")] > 0
        if not self.densities:
            return self.prior * has_words
        log_bad, log_good = (
            density.log_density(features) for density in self.densities
        )
        return np.exp(log_good - np.logaddexp(log_bad, log_good)) * has_words


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    pooling: float = 0.5,
    ridge: float = 0.1,
) -> QualityModel:
    """Train on all documents labelled 0 (bad) or 1 (good) in `labels`. Other labels and null ids are ignored.

    `pooling` is the weight of the pooled covariance in each class covariance, and `ridge` is the weight of the diagonal
    target, which holds the overall feature variances. Duplicate documents count once per occurrence, and a document
    with both labels is treated as bad. Text is never shuffled.
    """
    if not (0 <= pooling <= 1 and 0 < ridge <= 1):
        raise ValueError("pooling must lie in [0, 1] and ridge in (0, 1]")
    label_rows = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    texts = docs.select(col(id_col).alias("id"), sanitize_text(text_col).alias("text"))
    moments = _compute_class_moments(
        _extract_labelled_features(texts, label_rows.filter("label IN (0, 1)"))
    )
    class_counts = moments[:, 0, 0]
    prior = float((class_counts[1] + 1) / (class_counts.sum() + 2))
    if not class_counts.all():
        return QualityModel((), prior)

    means, covariances = map(np.array, zip(*map(_compute_mean_and_covariance, moments)))
    pooled_cov = np.average(covariances, axis=0, weights=class_counts)
    diagonal_target = np.diag(
        np.diag(_compute_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-4
    )
    bad_cov, good_cov = (1 - ridge) * (
        (1 - pooling) * covariances + pooling * pooled_cov
    ) + ridge * diagonal_target
    return QualityModel(
        tuple(
            map(
                ClassDensity.of,
                means,
                (good_cov + bad_cov, good_cov),
                (1 - prior, prior),
            )
        ),
        prior,
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Append `score`, the probability that a document is good. Texts with no words score 0. Does not shuffle."""
    score = make_text_udf(lambda texts: pa.array(model.scores(texts)), "DOUBLE")(
        sanitize_text(text_col)
    )
    return append_struct_fields(docs, record(score=score))


def extract_document_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order.

    Sizes are log-transformed and ratios use the arcsine square root, which brings both closer to a normal distribution.
    """
    code_points, char_offsets = to_code_points(texts)
    bin_indices = (
        offsets_to_row_indices(char_offsets) * 6
        + build_character_table(code_points, _classify_characters)[code_points]
    )
    char_counts = np.bincount(bin_indices, minlength=6 * len(texts)).reshape(-1, 6).T
    non_space_count = char_counts.sum(axis=0) - char_counts[SPACE]

    data, offsets = to_utf8_bytes(texts)
    words, word_offsets = extract_byte_runs(data, offsets, data > ord(" "))
    lines, line_offsets = extract_byte_runs(data, offsets, data != ord("\n"))
    word_count = np.diff(word_offsets)
    line_count = np.diff(line_offsets)
    distinct_words, top_word_count, consecutive_repeats = _compute_repetition_stats(
        words, word_offsets
    )
    distinct_lines, _, _ = _compute_repetition_stats(lines, line_offsets)
    short_words = row_sums(
        pc.binary_length(words).to_numpy() <= SHORT_WORD_LENGTH, word_offsets
    )

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / (total + RATIO_SMOOTHING)))

    features = {
        "words": np.log1p(word_count),
        "word_length": np.log1p(non_space_count / np.maximum(word_count, 1)),
        "words_per_line": np.log1p(word_count / np.maximum(line_count, 1)),
        "upper_case_share": arcsine_ratio(
            char_counts[UPPER], char_counts[UPPER] + char_counts[LOWER]
        ),
        "digit_share": arcsine_ratio(char_counts[DIGIT], non_space_count),
        "punctuation_share": arcsine_ratio(char_counts[PUNCTUATION], non_space_count),
        "symbol_share": arcsine_ratio(char_counts[SYMBOL], non_space_count),
        "vocabulary_growth": np.log1p(distinct_words)
        / np.log1p(np.maximum(word_count, 1)),
        "commonest_word_share": arcsine_ratio(
            np.maximum(top_word_count - 1, 0), word_count
        ),
        "stutter_share": arcsine_ratio(consecutive_repeats, word_count),
        "short_word_share": arcsine_ratio(short_words, word_count),
        "repeated_line_share": arcsine_ratio(line_count - distinct_lines, line_count),
    }
    return np.stack([features[name] for name in FEATURE_NAMES], axis=1)


def _extract_labelled_features(texts: DataFrame, label_rows: DataFrame) -> DataFrame:
    """Return the feature vector (`statistics`) and `label` of each labelled text.

    The labels are counted first. A small label set is broadcast, and features are extracted only for labelled texts.
    Otherwise features are extracted for all texts before the join, so the features are shuffled instead of the text.
    """
    features = make_text_udf(_extract_feature_arrays, "ARRAY<DOUBLE>")("text").alias(
        "statistics"
    )
    labels = label_rows.groupBy("id").agg(F.min("label").alias("label"))
    if label_rows.count() <= MAX_BROADCAST_KEYS:
        return texts.join(broadcast(labels), "id").select(features, "label")
    return texts.select("id", features).join(labels, "id")


def _extract_feature_arrays(texts: pa.Array) -> pa.Array:
    return matrix_to_list_array(extract_document_features(texts))


def _classify_characters(characters: pa.Array) -> np.ndarray:
    conditions = {
        UPPER: pc.utf8_is_upper(characters),
        LOWER: pc.utf8_is_alpha(characters),
        DIGIT: pc.utf8_is_numeric(characters),
        SPACE: pc.utf8_is_space(characters),
        PUNCTUATION: pc.is_in(characters, pa.array(PROSE_PUNCTUATION)),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), SYMBOL).astype(np.uint8)


def _compute_repetition_stats(
    items: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct item count, highest item frequency, and number of consecutive repeats."""
    num_texts = len(offsets) - 1
    keys = (
        offsets_to_row_indices(offsets) << 32
        | items.dictionary_encode().indices.to_numpy()
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, unique_keys >> 32, counts)
    consecutive_repeats = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=num_texts
    )
    return (
        np.bincount(unique_keys >> 32, minlength=num_texts),
        max_counts,
        consecutive_repeats,
    )


def _compute_class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, features) with itself for each class, pre-aggregating within each partition."""
    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros(shape)
        for batch in batches:
            augmented = np.insert(
                batch["statistics"].flatten().to_numpy().reshape(len(batch), -1),
                0,
                1,
                axis=1,
            )
            for label in (0, 1):
                class_rows = augmented[batch["label"].to_numpy() == label]
                moments[label] += class_rows.T @ class_rows
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "total": moments.ravel()}
        )

    register_pickle_by_value()
    partial_sums = examples.select("statistics", "label").mapInArrow(
        aggregate_partition, "cell BIGINT, total DOUBLE"
    )
    moments = np.zeros(shape)
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        moments.flat[cell] = total
    return moments


def _compute_mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    averages = moments / moments[0, 0]
    mean = averages[0, 1:]
    return mean, averages[1:, 1:] - np.outer(mean, mean)
