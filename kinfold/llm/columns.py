"""Shared DataFrame and Column helpers for the corpus operators."""

import uuid
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
    translate,
    xxhash64,
)

from kinfold.llm.ragged import CHUNK_BYTES, iter_text_chunks
from kinfold.session import register_pickle_by_value
from kinfold.sources.tables import materialize

# Maximum number of join keys to broadcast (about 60 MB).
MAX_BROADCAST_KEYS = 500_000
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def sanitize_text(column: str) -> Column:
    """Cast `column` to string, converting null to an empty string and replacing invalid UTF-8 bytes."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def lower_ascii(text: Column) -> Column:
    """Lowercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct column from the given fields, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def append_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of `struct_col` as top-level columns, replacing existing columns with the same names."""
    temp_col = f"result_{uuid.uuid4().hex}"
    with_struct_df = df.withColumn(temp_col, struct_col)
    return (
        with_struct_df.drop(*with_struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def configure_arrow_batches() -> None:
    """Register pickling by value and cap Arrow batches at 4 MB, unless the session already sets a limit.

    Spark's default is 16 times larger, and each core holds several copies of a batch in off-heap memory.
    """
    register_pickle_by_value()
    conf = SparkSession.active().conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to chunks of about `chunk_bytes`, never splitting a text."""
    configure_arrow_batches()

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for _, chunk in iter_text_chunks(texts, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, result_type)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a composite key of id and text hash, which identifies a document even if its id is null or duplicated."""
    return record(id=col(id_col), digest=xxhash64(sanitize_text(text_col)))


def anti_join_keys(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is not in the single-column `keys_df`."""
    return _filter_by_keys(docs, key, keys_df, "anti")


def semi_join_keys(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `key` is in the single-column `keys_df`."""
    return _filter_by_keys(docs, key, keys_df, "semi")


def _filter_by_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    """Join `docs` to the distinct keys. Counts the keys eagerly and broadcasts a small set to avoid a shuffle."""
    key_col = f"listed_{uuid.uuid4().hex}"
    distinct_keys_df = materialize(keys_df.toDF(key_col).distinct())
    if distinct_keys_df.count() <= MAX_BROADCAST_KEYS:
        distinct_keys_df = broadcast(distinct_keys_df)
    return docs.join(distinct_keys_df, key == col(key_col), how)
