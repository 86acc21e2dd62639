"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample with
FTRL-Proximal (McMahan et al., KDD 2013), whose elastic-net penalty leaves most of them at exactly zero. Part of
the sample is held out for temperature scaling (Guo et al., ICML 2017), so scores are calibrated probabilities.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, xxhash64

from kinfold.llm.columns import (
    append_struct_fields,
    configure_arrow_batches,
    make_text_udf,
    sanitize_text,
)
from kinfold.llm.ragged import (
    build_character_table,
    to_code_points,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
    iter_text_chunks,
)
from kinfold.operators.frames import aggregate_by_keys

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
NUM_BUCKETS = 1 << BUCKET_BITS
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
CALIBRATION_STRIDE = 5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format with one row per text and one column per hash bucket."""

    offsets: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entries = concat_ranges(self.offsets[row_indices], lengths)
        return replace(
            self,
            offsets=lengths_to_offsets(lengths),
            buckets=self.buckets[entries],
            values=self.values[entries],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply this matrix by the transpose of `weights`, which has one row per class."""
        return np.stack(
            [
                row_sums(row[self.buckets] * self.values, self.offsets)
                for row in weights
            ],
            axis=1,
        )

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to sublinear TF-IDF weights and L2-normalise each row."""
        values = (1 + np.log(self.values)) * idf[self.buckets]
        norms = np.sqrt(row_sums(values * values, self.offsets)).astype(np.float32)
        return replace(self, values=values / np.repeat(norms, np.diff(self.offsets)))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL-Proximal hyperparameters. The learning rate is alpha / (beta + sqrt(sum of squared gradients))."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01
    epochs: int = 2
    batch_rows: int = 16

    def fit(
        self,
        examples: SparseRows,
        labels: np.ndarray,
        train_indices: np.ndarray,
        num_classes: int,
    ) -> np.ndarray:
        """Fit one row of weights per class, minimising cross-entropy on `train_indices` plus an elastic-net penalty."""
        linear_accum = np.zeros((NUM_BUCKETS, num_classes), np.float32)
        sq_grad_accum = np.zeros((NUM_BUCKETS, num_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            shuffled_indices = rng.permutation(train_indices)
            for start in range(0, len(shuffled_indices), self.batch_rows):
                batch_indices = shuffled_indices[start : start + self.batch_rows]
                batch = examples.take(batch_indices)
                active_buckets, column_indices = np.unique(
                    batch.buckets, return_inverse=True
                )
                features = np.zeros(
                    (len(batch_indices), len(active_buckets)), np.float32
                )
                features[offsets_to_row_indices(batch.offsets), column_indices] = (
                    batch.values
                )
                old_sq_grad = sq_grad_accum[active_buckets]
                weights = self._leader(linear_accum[active_buckets], old_sq_grad)
                errors = _softmax(features @ weights)
                errors[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
                gradient = features.T @ errors
                new_sq_grad = sq_grad_accum[active_buckets] = old_sq_grad + gradient**2
                linear_accum[active_buckets] += (
                    gradient
                    - (np.sqrt(new_sq_grad) - np.sqrt(old_sq_grad))
                    / self.alpha
                    * weights
                )
        return np.ascontiguousarray(self._leader(linear_accum, sq_grad_accum).T)

    def _leader(
        self, linear_accum: np.ndarray, sq_grad_accum: np.ndarray
    ) -> np.ndarray:
        soft_thresholded = np.sign(linear_accum) * np.maximum(
            np.abs(linear_accum) - self.l1, 0
        )
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_accum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. It uses 1 MB per language, regardless of corpus size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: Column) -> Column:
        """Return a struct column of `lang_pred` and `score`, as described in `identify_languages`."""
        return make_text_udf(self._predict, "lang_pred STRING, score DOUBLE")(text)

    def _predict(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            features = count_ngrams(texts).tf_idf(self.idf)
            has_letters = np.diff(features.offsets) > 0
            probabilities = _softmax(
                features.times(self.weights)[has_letters] / self.temperature
            )
            class_ids[has_letters], scores[has_letters] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED_LANGUAGE]).take(class_ids)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    *,
    text_col: str = "text",
    label_col: str = "lang",
    max_examples: int = 5_000,
    sample_bytes: int = 64 << 20,
    optimizer: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a classifier for the languages in `label_col`, ignoring rows with a null label or no letters.

    The weights and temperature are fitted on at most `max_examples` distinct, untruncated texts, or fewer if they would
    exceed roughly `sample_bytes`. Sampling is hash-based and balanced across languages. If there are no usable rows,
    the model has no languages and classifies every text as undetermined.
    """
    labelled_df = docs.select(
        sanitize_text(text_col).alias("text"),
        col(label_col).cast("string").alias("label"),
    )
    labelled_df = labelled_df.filter(
        col("label").isNotNull() & col("text").rlike(r"\p{L}")
    )
    agg_exprs = {
        "texts": "count(*)",
        "different": "approx_count_distinct(text)",
        "mean_bytes": "avg(octet_length(text))",
    }
    label_stats = aggregate_by_keys(labelled_df, ["label"], **agg_exprs).collect()
    languages = tuple(sorted(row.label for row in label_stats))
    if not languages:
        return LanguageModel(
            (),
            np.ones(NUM_BUCKETS, np.float32),
            np.zeros((0, NUM_BUCKETS), np.float32),
            1.0,
        )

    num_docs = sum(row.texts for row in label_stats)
    idf = (
        np.log((1 + num_docs) / (1 + _compute_document_frequencies(labelled_df))) + 1
    ).astype(np.float32)
    sample_fractions = {
        row.label: min(max_examples, sample_bytes / row.mean_bytes)
        / len(languages)
        / max(row.different, 1)
        for row in label_stats
    }
    examples, label_names = _sample_examples(
        labelled_df, sample_fractions, max_examples
    )
    examples = examples.tf_idf(idf)
    labels = pc.index_in(label_names, pa.array(languages)).to_numpy()

    # Rows are sorted by language, so the holdout is stratified and each language keeps its first example for training.
    rank_in_language = np.arange(len(labels)) - np.searchsorted(labels, labels)
    is_holdout = rank_in_language % CALIBRATION_STRIDE == CALIBRATION_STRIDE - 1
    weights = optimizer.fit(
        examples, labels, np.flatnonzero(~is_holdout), len(languages)
    )
    logits = examples.take(np.flatnonzero(is_holdout)).times(weights)
    return LanguageModel(
        languages, idf, weights, fit_temperature(logits, labels[is_holdout])
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, text_col: str = "text"
) -> DataFrame:
    """Append `lang_pred` (the most likely language) and `score` (its calibrated probability) without a shuffle.

    Texts that are null or contain no letters get `und` with score 0. Ties are broken alphabetically by language.
    """
    return append_struct_fields(docs, model.predict(sanitize_text(text_col)))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Return, unchanged, the rows classified as one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. Texts without letters are always dropped. A model with no
    languages cannot classify the remaining texts, so they are all kept.
    """
    text = sanitize_text(text_col)
    if not model.languages:
        return docs.filter(text.rlike(r"\p{L}"))
    prediction = model.predict(text)
    allowed_languages = model.languages if languages is None else languages
    return docs.filter(
        prediction["lang_pred"].isin(*allowed_languages)
        & (prediction["score"] >= min_score)
        & (prediction["score"] > 0)
    )


def count_ngrams(texts: pa.Array) -> SparseRows:
    """Count hashed character n-grams of lowercased, space-padded words. Texts without letters yield empty rows."""
    code_points, offsets = to_code_points(
        pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
    )
    code_points = build_character_table(code_points, _lowercase_code_points)[
        code_points
    ]
    is_letter = code_points != 0
    key_dtype = np.uint32 if len(texts) < 1 << (32 - BUCKET_BITS) else np.uint64
    row_keys = np.arange(len(texts) + 1, dtype=key_dtype) << BUCKET_BITS
    char_row_keys = np.repeat(row_keys[:-1], np.diff(offsets))

    keys = []
    hashes = np.ones(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for shift in range(MAX_NGRAM_LENGTH):
        num_ngrams = max(len(code_points) - shift, 0)
        hashes = (
            (hashes ^ (hashes >> 15))[:num_ngrams] + code_points[shift:]
        ) * GOLDEN_RATIO_32
        if shift < 2:
            is_valid = is_letter[:num_ngrams] | is_letter[shift:]
        else:
            is_valid = within_word = (
                within_word[:num_ngrams] & is_letter[shift - 1 : shift - 1 + num_ngrams]
            )
        keys.append(
            (char_row_keys[:num_ngrams] | (hashes >> (32 - BUCKET_BITS)))[is_valid]
        )
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    buckets = (unique_keys & (NUM_BUCKETS - 1)).astype(np.int32)
    return SparseRows(
        np.searchsorted(unique_keys, row_keys), buckets, counts.astype(np.float32)
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of `logits` on `labels`, or 1 if there are no examples.

    Targets use Laplace (add-one) smoothing so that a perfectly classified sample does not drive the temperature to zero.
    """
    num_examples, num_classes = logits.shape
    if not num_examples or num_classes < 2:
        return 1.0
    targets = (np.eye(num_classes)[labels] * num_examples + 1) / (
        num_examples + num_classes
    )
    low, high = 0.01, 100.0
    for _ in range(40):
        mid = np.sqrt(low * high)
        is_overconfident = ((_softmax(logits / mid) - targets) * logits).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(np.sqrt(low * high))


def _lowercase_code_points(characters: pa.Array) -> np.ndarray:
    """Return the lowercase code point of each letter, and 0 for all other characters."""
    lowercase = np.array(
        [ord(character[0]) for character in pc.utf8_lower(characters).to_pylist()],
        np.uint32,
    )
    return lowercase * pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _compute_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    """Count the texts in which each hash bucket occurs, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_BUCKETS, np.int64)
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                doc_counts += np.bincount(
                    count_ngrams(chunk).buckets, minlength=NUM_BUCKETS
                )
        nonzero_buckets = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "texts": doc_counts[nonzero_buckets]}
        )

    configure_arrow_batches()
    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_partition, "bucket BIGINT, texts BIGINT"
    )
    totals = (
        partial_counts_df.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    frequencies = np.zeros(NUM_BUCKETS, np.int64)
    frequencies[totals["bucket"].to_numpy()] = totals["texts"].to_numpy()
    return frequencies


def _sample_examples(
    labelled_df: DataFrame, fractions: dict[str, float], limit: int
) -> tuple[SparseRows, pa.Array]:
    """Sample a fraction of each language's distinct texts and return n-gram counts and labels, sorted by label."""

    def to_ngram_lists(texts: pa.Array) -> pa.Array:
        ngrams = count_ngrams(texts)
        list_arrays = [
            pa.ListArray.from_arrays(ngrams.offsets, values)
            for values in (ngrams.buckets, ngrams.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["buckets", "counts"])

    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("label")
    ]
    sampling_key = (xxhash64("text") / 2.0**64 + 0.5) / fraction
    sampled_df = (
        labelled_df.withColumn("draw", sampling_key).filter("draw <= 1").distinct()
    )
    ngrams = make_text_udf(to_ngram_lists, "buckets ARRAY<INT>, counts ARRAY<FLOAT>")(
        "text"
    )
    sample = (
        append_struct_fields(sampled_df, ngrams)
        .drop("text")
        .orderBy("draw", "label")
        .limit(limit)
        .toArrow()
    )
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    buckets, counts = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("buckets", "counts")
    )
    lengths = pc.list_value_length(sample["buckets"]).to_numpy()
    return (
        SparseRows(lengths_to_offsets(lengths), buckets, counts),
        sample["label"].combine_chunks(),
    )
