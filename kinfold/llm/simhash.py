"""Near-duplicate detection using SimHash fingerprints (Charikar, STOC 2002) and vantage-point trees.

Finding the groups reads each text once and never shuffles it. Fingerprints are deduplicated before the search, and each
task emits only a spanning forest of its pairs, so neither exact nor near-duplicates incur quadratic cost.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from kinfold.llm.columns import (
    semi_join_keys,
    document_key,
    let,
    lower_ascii,
    configure_arrow_batches,
    sanitize_text,
    anti_join_keys,
)
from kinfold.llm.ragged import (
    lengths_to_offsets,
    offsets_to_row_indices,
    iter_slices_by_weight,
)
from kinfold.llm.vantage import SHARD_ROWS, shard_fingerprints, find_pairs_in_shards
from kinfold.operators.components import connected_components, find_component_roots
from kinfold.operators.skew import salted_lookup_join
from kinfold.sources.tables import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_BATCH_SIZE = 1 << 18
EDGES_HELD = 1 << 20


def fingerprint_documents(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's `key` and 64-bit `fingerprint`, the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is a
    single shingle, and a text with no words has fingerprint 0.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_words + 1, lit(1)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                array_join(F.slice(words, start, shingle_words), " ")
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "fingerprint": _compute_majority_bits(batch["hashes"]),
                }
            )

    configure_arrow_batches()
    words = regexp_extract_all(
        lower_ascii(sanitize_text(text_col)), lit(WORD_PATTERN), 0
    )
    hashed = docs.select(
        document_key(id_col, text_col).alias("key"),
        let(words, hash_shingles).alias("hashes"),
    )
    return hashed.mapInArrow(
        compute_fingerprints,
        f"key {hashed.schema['key'].dataType.simpleString()}, fingerprint BIGINT",
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return `id_col`, `fingerprint` and `component_id` (the minimum id in its connected component) for each input row.

    Fingerprints match when their Hamming distance is at most `max_distance`, and no match is missed. Null and blank
    texts all have fingerprint 0, so they form one group. Rows with a null id match normally but never supply the
    `component_id`, which is null only if every id in the group is null. Other columns are ignored.
    """
    grouped = _assign_group_representatives(
        docs, id_col, text_col, shingle_words, max_distance, shard_rows
    )
    return grouped.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Keep exactly one unchanged row per group from `find_near_duplicate_groups`: the one with the minimum id.

    Null ids sort last. Ties are broken by the hash of the text, then by the hash of the whole row.
    """
    grouped = materialize(
        _assign_group_representatives(
            docs, id_col, text_col, shingle_words, max_distance, shard_rows
        )
    )
    is_representative = col("key") == col("leader")
    key = document_key(id_col, text_col)
    duplicate_keys = materialize(
        grouped.filter(is_representative)
        .groupBy("key")
        .count()
        .filter("count > 1")
        .select("key")
    )
    unique_docs = anti_join_keys(
        docs,
        key,
        grouped.filter(~is_representative).select("key").union(duplicate_keys),
    )
    if duplicate_keys.isEmpty():
        return unique_docs
    # Only rows with the same id and text need a shuffle to break the tie. Each task sends one row per key.
    row_number_col = f"copy_{uuid.uuid4().hex}"
    window = Window.partitionBy(key).orderBy(xxhash64(to_json(struct("*"))))
    ranked_duplicates = semi_join_keys(docs, key, duplicate_keys).withColumn(
        row_number_col, row_number().over(window)
    )
    return unique_docs.union(
        ranked_duplicates.filter(col(row_number_col) == 1).drop(row_number_col)
    )


def _assign_group_representatives(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    shingle_words: int,
    max_distance: int,
    shard_rows: int,
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, and the key of its group's representative as `leader`."""
    fingerprints = fingerprint_documents(
        docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words
    )
    # A unique row id lets the final salted join spread even identical rows across partitions.
    fingerprints = materialize(
        fingerprints.withColumn("row", monotonically_increasing_id())
    )
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for forest in _build_spanning_forests(
            find_pairs_in_shards(batches, max_distance)
        ):
            yield pa.record_batch(list(forest), ["a", "b"])

    edges = shard_fingerprints(
        distinct_fingerprints, max_distance, shard_rows
    ).mapInArrow(find_edges, "a BIGINT, b BIGINT")
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    labelled = materialize(
        distinct_fingerprints.join(labels, "fingerprint", "left").withColumn(
            "label", coalesce("label", "fingerprint")
        )
    )
    representatives = labelled.groupBy("label").agg(
        F.min("first")["key"].alias("leader")
    )
    representative_lookup = materialize(
        salted_lookup_join(labelled.drop("first"), representatives, "label").drop(
            "label"
        )
    )
    return salted_lookup_join(fingerprints, representative_lookup, "fingerprint").drop(
        "row"
    )


def _build_spanning_forests(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Reduce pairs to spanning forests with the same connectivity, compacting incrementally and flushing large ones."""

    def compact_edges(edge_batches: list[np.ndarray]) -> np.ndarray:
        nodes, endpoints = np.unique(
            np.concatenate(edge_batches, axis=1), return_inverse=True
        )
        roots = nodes[find_component_roots(endpoints.reshape(2, -1), len(nodes))]
        return np.stack([roots, nodes])[:, roots != nodes]

    edge_batches, num_edges = [], 0
    for pair_batch in pairs:
        edge_batches.append(np.stack(pair_batch))
        num_edges += len(pair_batch[0])
        if num_edges > EDGES_HELD:
            edge_batches = [compact_edges(edge_batches)]
            num_edges = edge_batches[0].shape[1]
            if 2 * num_edges > EDGES_HELD:
                yield edge_batches.pop()
                num_edges = 0
    if edge_batches:
        yield compact_edges(edge_batches)


def _compute_majority_bits(hashes: pa.Array) -> pa.Array:
    """For each list of hashes, return the bits set in more than half of them. Bits are counted one byte at a time."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(np.float64)
    lengths = hashes.value_lengths().to_numpy()
    majority = np.zeros((len(hashes), 8), np.uint8)
    for rows in iter_slices_by_weight(lengths + 256, HASH_BATCH_SIZE):
        hash_bytes = hashes[rows].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        bin_offsets = offsets_to_row_indices(lengths_to_offsets(lengths[rows])) * 256
        for byte_index in range(8):
            byte_counts = np.bincount(
                bin_offsets + hash_bytes[:, byte_index],
                minlength=256 * len(lengths[rows]),
            ).reshape(-1, 256)
            is_majority = 2 * (byte_counts @ byte_to_bits) > lengths[rows, None]
            majority[rows, byte_index] = np.packbits(
                is_majority, axis=1, bitorder="little"
            )[:, 0]
    return pa.array(majority.view(np.int64)[:, 0])
