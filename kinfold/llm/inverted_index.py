"""Positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document, as in a search engine: each table row is a segment holding the postings for about
2 MB of text. Building and searching therefore need no shuffle, and even a term that makes up a third of the corpus is
spread across all segments without causing skew. Each segment has these columns:

- `documents` and `lengths`: the key (id and text digest) and word count of each document;
- `terms` and `frequencies`: the distinct words and their occurrence counts;
- `positions`: the concatenated posting lists, in term order, as ascending segment-relative 32-bit positions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from kinfold.llm.columns import document_key, configure_arrow_batches, sanitize_text
from kinfold.llm.ragged import (
    extract_byte_runs,
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_weight,
    iter_text_chunks,
    to_utf8_bytes,
)
from kinfold.operators.frames import union_by_name
from kinfold.sources.storage import Folder
from kinfold.sources.tables import materialize, read_table

SEGMENT_BYTES = 1 << 21
# Maximum amount of query text sent to the executors at once. A longer item is sent on its own.
QUERY_BLOCK_CHARACTERS = 1 << 21
CANDIDATE_BATCH_SIZE = 1 << 20
# Segment rows are large, so the Parquet writer must check its buffer size after every row.
SEGMENT_FILE_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def build_index(
    docs: DataFrame, folder: Folder, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Index every word in `docs`, write the index as a new table in `folder`, and return the stored table."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_chunks(batch["text"], SEGMENT_BYTES):
                yield _build_segment(batch["key"][row_slice], texts)

    configure_arrow_batches()
    keyed_df = docs.select(
        document_key(id_col, text_col).alias("key"),
        sanitize_text(text_col).alias("text"),
    )
    schema = (
        f"documents ARRAY<{keyed_df.schema['key'].dataType.simpleString()}>, lengths ARRAY<BIGINT>, "
        "terms ARRAY<STRING>, frequencies ARRAY<INT>, positions BINARY"
    )
    keyed_df.mapInArrow(build_segments, schema).write.options(
        **SEGMENT_FILE_OPTIONS
    ).parquet(folder.path)
    return read_table(folder, schema)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return the `key` and `n_words` of each indexed document without reading the postings."""
    return index.select(inline(arrays_zip("documents", "lengths"))).toDF(
        "key", "n_words"
    )


def search_index(
    index: DataFrame,
    items: DataFrame,
    *,
    window: int,
    slop: int = 0,
    id_col: str = "item_id",
    text_col: str = "text",
    block_characters: int = QUERY_BLOCK_CHARACTERS,
) -> DataFrame:
    """Search for every `window`-word n-gram of each item. Shorter items are matched in full; empty ones are skipped.

    A phrase match has the words consecutively. A proximity match has them in order with 1 to `slop` words inserted.
    Matches are merged into maximal spans per document, item and match type. Returns the document `key`, `item_id` as a
    string, `exact` (true for phrase matches), and the zero-based word offsets `start` and `end` (exclusive).

    Items are sent to the executors in blocks of bounded size, and the index is scanned once per block.
    """
    if window < 1 or slop < 0:
        raise ValueError("the window must be positive and the slop not negative")
    key_type = index.schema["documents"].dataType.elementType.simpleString()
    schema = f"key {key_type}, item_id STRING, exact BOOLEAN, start BIGINT, end BIGINT"

    def search_block(phrases: Phrases) -> DataFrame:
        def search_segments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from IndexSegment(batch.slice(row, 1)).passages(phrases, slop)

        return materialize(index.mapInArrow(search_segments, schema))

    configure_arrow_batches()
    queries_df = items.select(col(id_col).cast("string"), sanitize_text(text_col))
    return union_by_name(
        search_block(Phrases.of(block, window))
        for block in _iter_query_blocks(queries_df, block_characters)
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize `texts` into dictionary-encoded words and per-text offsets. A word is a run of ASCII alphanumeric or
    non-ASCII characters; ASCII letters are lowercased."""
    byte_lookup = np.array(
        [ord(chr(b).lower()) * chr(b).isalnum() if b < 128 else b for b in range(256)],
        np.uint8,
    )
    data, offsets = to_utf8_bytes(texts)
    data = byte_lookup[data]
    words, word_offsets = extract_byte_runs(data, offsets, data != 0)
    return words.dictionary_encode(), word_offsets


@dataclass(frozen=True)
class Phrases:
    """The distinct n-grams of a block of items. Each row of `words` holds indices into `terms`, padded with -1."""

    terms: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    item_offsets: np.ndarray

    @classmethod
    def of(cls, block: list[tuple[str | None, str]], window: int) -> "Phrases":
        encoded, offsets = split_words(
            pa.array([text for _, text in block], pa.string())
        )
        lengths = np.diff(offsets)
        ngram_counts = np.where(lengths > 0, np.maximum(lengths - window + 1, 1), 0)
        ngram_items = np.repeat(np.arange(len(block)), ngram_counts)
        positions = concat_ranges(offsets[:-1], ngram_counts)[:, None] + np.arange(
            window
        )
        padded = np.append(encoded.indices.to_numpy(), np.full(window, -1, np.int32))
        ngrams = np.where(
            positions < offsets[ngram_items + 1, None], padded[positions], -1
        )
        words, phrase_ids = np.unique(ngrams, axis=0, return_inverse=True)
        phrase_ids, items = np.unique(
            np.stack([phrase_ids.ravel(), ngram_items]), axis=1
        )
        item_ids = pa.array([item_id for item_id, _ in block], pa.string())
        item_offsets = np.searchsorted(phrase_ids, np.arange(len(words) + 1))
        return cls(
            encoded.dictionary.cast(pa.string()), words, item_ids, items, item_offsets
        )


class IndexSegment:
    """A searchable in-memory view of one index row."""

    def __init__(self, row: pa.RecordBatch):
        self.documents = row["documents"].flatten()
        self.terms = row["terms"].flatten()
        self.bounds = lengths_to_offsets(row["lengths"].flatten().to_numpy())
        self.frequencies = row["frequencies"].flatten().to_numpy()
        self.offsets = lengths_to_offsets(self.frequencies)
        self.positions = np.frombuffer(row["positions"][0].as_buffer(), "<i4")
        # Pack (term, position) into one sorted int64 key so that a single binary search covers many posting lists.
        postings = (
            np.repeat(np.arange(len(self.terms)) << 32, self.frequencies)
            + self.positions
        )
        self.postings = np.append(postings, np.iinfo(np.int64).max)

    def passages(self, phrases: Phrases, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield the `search_index` result rows for this segment."""
        spans_by_type = {
            True: np.empty((4, 0), np.int64),
            False: np.empty((4, 0), np.int64),
        }
        for phrase, document, start, end in self._matches(phrases, slop):
            item_counts = np.diff(phrases.item_offsets)[phrase]
            is_exact = end - start == (phrases.words[phrase] >= 0).sum(axis=1)
            for chunk in iter_slices_by_weight(item_counts, CANDIDATE_BATCH_SIZE):
                match = np.repeat(
                    np.arange(chunk.start, chunk.stop), item_counts[chunk]
                )
                item = phrases.items[
                    concat_ranges(
                        phrases.item_offsets[phrase[chunk]], item_counts[chunk]
                    )
                ]
                spans = np.stack([item, document[match], start[match], end[match]])
                for exact in spans_by_type:
                    spans_by_type[exact] = _merge_spans(
                        np.concatenate(
                            [spans_by_type[exact], spans[:, is_exact[match] == exact]],
                            axis=1,
                        )
                    )
        for exact, (item, document, start, end) in spans_by_type.items():
            doc_offset = self.bounds[document]
            yield pa.record_batch(
                {
                    "key": self.documents.take(document),
                    "item_id": phrases.item_ids.take(item),
                    "exact": np.full(len(item), exact),
                    "start": start - doc_offset,
                    "end": end - doc_offset,
                }
            )

    def _matches(self, phrases: Phrases, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (phrase, document, start, end), intersecting each phrase's posting lists rarest term first."""
        segment_to_query = (
            pc.index_in(self.terms, phrases.terms).fill_null(-1).to_numpy()
        )
        query_to_segment = np.full(len(phrases.terms) + 1, -1)
        query_to_segment[segment_to_query[segment_to_query >= 0]] = np.flatnonzero(
            segment_to_query >= 0
        )
        query_term_freqs = np.append(self.frequencies, np.int32(0))[query_to_segment]
        query_term_freqs[-1] = np.iinfo(np.int32).max
        candidates = np.flatnonzero(query_term_freqs[phrases.words].all(axis=1))
        terms = query_to_segment[phrases.words[candidates]]
        frequencies = query_term_freqs[phrases.words[candidates]]
        freq_order = np.argsort(frequencies, axis=1)
        min_freqs = frequencies.min(axis=1)

        for chunk in iter_slices_by_weight(
            min_freqs, CANDIDATE_BATCH_SIZE // (slop + 1)
        ):
            chunk_phrases = np.arange(chunk.start, chunk.stop)
            phrase = np.repeat(chunk_phrases, min_freqs[chunk])
            anchors = self.positions[
                concat_ranges(
                    self.offsets[terms[chunk_phrases, freq_order[chunk, 0]]],
                    min_freqs[chunk],
                )
            ]
            start = anchors - freq_order[phrase, 0]
            for rank in range(1, terms.shape[1]):
                word_idx = freq_order[phrase, rank]
                term = terms[phrase, word_idx]
                expected_pos = start + word_idx
                within_slop = (term < 0) | (
                    self._next(term, expected_pos - slop) <= expected_pos + slop
                )
                phrase = phrase[within_slop]
                start = start[within_slop]
            phrase, document, start, end = self._in_order(terms, phrase, start, slop)
            yield candidates[phrase], document, start, end

    def _in_order(
        self, terms: np.ndarray, phrase: np.ndarray, max_start: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Greedily match the terms in order within one document, trying each start up to `slop` before `max_start`."""
        phrase = np.repeat(phrase, slop + 1)
        start = (max_start[:, None] - np.arange(slop + 1)).ravel()
        first_term_matches = self._next(terms[phrase, 0], start) == start
        phrase = phrase[first_term_matches]
        start = start[first_term_matches]
        end = start + 1
        for word_idx in range(1, terms.shape[1]):
            term = terms[phrase, word_idx]
            end = np.where(term < 0, end, self._next(term, end) + 1)
            within_slop = end - start <= word_idx + 1 + slop
            phrase = phrase[within_slop]
            start = start[within_slop]
            end = end[within_slop]
        document = np.searchsorted(self.bounds, start, side="right") - 1
        within_doc = end <= self.bounds[document + 1]
        return (
            phrase[within_doc],
            document[within_doc],
            start[within_doc],
            end[within_doc],
        )

    def _next(self, term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after `position`, or a position past the segment if there is none."""
        base = np.maximum(term, 0) << 32
        return np.minimum(
            self.postings[
                np.searchsorted(self.postings, base + np.maximum(position, 0))
            ]
            - base,
            1 << 32,
        )


def _build_segment(keys: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    words, offsets = split_words(texts)
    term_ids = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<i4")
    list_columns = {
        "documents": keys,
        "lengths": np.diff(offsets),
        "terms": words.dictionary.cast(pa.string()),
        "frequencies": np.bincount(term_ids).astype(np.int32),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(row | {"positions": pa.array([positions.tobytes()])})


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans per item and document. Each column is one (item, document, start, end) span."""
    item, document, start, end = spans = spans[:, np.lexsort(spans[2::-1])]
    running_max_end = np.maximum.accumulate(item << 32 | end)
    is_new_span = np.ones(len(item), bool)
    is_new_span[1:] = ((item << 32 | start)[1:] > running_max_end[:-1]) | (
        document[1:] != document[:-1]
    )
    return np.vstack(
        [spans[:3, is_new_span], np.maximum.reduceat(end, np.flatnonzero(is_new_span))]
    )


def _iter_query_blocks(
    queries_df: DataFrame, max_chars: int
) -> Iterator[list[tuple[str | None, str]]]:
    """Yield (id, text) rows in blocks of bounded size. Always yields at least one block, which may be empty."""
    block, block_chars = [], 0
    for item_id, text in queries_df.toLocalIterator():
        if block and block_chars + len(text) > max_chars:
            yield block
            block, block_chars = [], 0
        block.append((item_id, text))
        block_chars += len(text) + 1
    yield block
