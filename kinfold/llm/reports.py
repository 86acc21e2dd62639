"""Predefined jobs that each apply one operator to a whole table. Every job takes `(spark, data_dir)`.

`data_dir` contains the Parquet tables `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality),
`benchmark` (item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    greatest,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
    when,
)

from kinfold.llm.decontamination import build_contamination_report
from kinfold.llm.html_extraction import train_default_extractor, extract_main_text
from kinfold.llm.language import identify_languages, train_language_model
from kinfold.llm.licenses import scan_licenses
from kinfold.llm.neighbours import find_nearest_neighbours
from kinfold.llm.packing import pack_sequences
from kinfold.llm.quality import score_quality, train_quality_model
from kinfold.llm.secrets import KNOWN_PATTERNS, RANDOM_KIND, scan_secrets
from kinfold.llm.simhash import find_near_duplicate_groups
from kinfold.llm.tokens import BytePairVocabulary, count_tokens

SMALLEST_SPLIT_BYTES = 4 << 20
CONTEXT_TOKENS = 1_024
QUALITY_THRESHOLD = 0.3
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_text_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table. Text is slow to process, so repartition a table too small to give each core an input split."""
    df = read_corpus_table(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    # Use the plan statistics: the reader has already listed the files, and listing again is slow on an object store.
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    return (
        df.repartition(num_cores)
        if size_bytes < num_cores * SMALLEST_SPLIT_BYTES
        else df
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the documents are `held_out` to evaluate accuracy."""
    docs = read_text_table(spark, data_dir).withColumn("held_out", _is_in_fold(2, of=4))
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(read_text_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans. Known-pattern matches are also counted, and hashed for comparing runs."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    return scan_secrets(read_text_table(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in KNOWN_PATTERNS
        ),
        sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(
        read_text_table(spark, data_dir, "pages"), train_default_extractor(spark)
    )
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to training sequences of 512 to 8,192 tokens."""
    return pack_sequences(
        count_tokens(read_text_table(spark, data_dir), BytePairVocabulary.load())
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document. A fifth of the documents are `held_out` to evaluate accuracy."""
    docs = read_text_table(spark, data_dir).withColumn("held_out", _is_in_fold(0, of=5))
    model = train_quality_model(
        docs.filter(~col("held_out")), read_corpus_table(spark, data_dir, "labels")
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", "held_out", "score", predicted)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding, excluding itself."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_STRIDE == 0), NUM_NEIGHBOURS
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences. `base_labels` uses only marker phrases; `labels` also includes matched notices.

    The score is that of the best-matching notice. A marker phrase without a notice is weaker evidence and scores 0.5.
    """

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    marker_score = when(size("markers") > 0, 0.5).otherwise(0.0)
    return scan_licenses(read_text_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("markers").cast("long").alias("n_base"),
        array_min("markers.word").alias("first_word"),
        array_max("markers.word").alias("last_word"),
        format_labels(col("markers.label")).alias("base_labels"),
        format_labels(concat("markers.label", "licenses.label")).alias("labels"),
        greatest(array_max("licenses.score"), marker_score).alias("score"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag those that exceed a 1,024-token context window."""
    counts = count_tokens(read_text_table(spark, data_dir), BytePairVocabulary.load())
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, and how many items it matches exactly or only approximately."""
    report = build_contamination_report(
        read_text_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def _is_in_fold(fold: int, *, of: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `of` equals `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
