"""Batches of texts as flat numpy arrays, for use inside tasks.

A ragged array is a flat array with `offsets`: row i is `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Arrays over this much text stay in the processor's cache, and a task's memory does not depend on Arrow's batch size.
CHUNK_BYTES = 1 << 19


def iter_slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most `limit` each. A heavier element gets a slice of its own."""
    totals = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(totals, totals[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Whole texts in chunks of about `max_bytes`, each with its place in `texts`."""
    for rows in iter_slices_by_weight(np.diff(to_utf8_bytes(texts)[1]) + 64, max_bytes):
        yield rows, texts[rows]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray, dtype=np.float64) -> np.ndarray:
    """The sum of each row, zero for an empty one."""
    filled = np.diff(offsets) > 0
    sums = np.zeros((len(filled), *values.shape[1:]), dtype)
    sums[filled] = np.add.reduceat(values, offsets[:-1][filled], axis=0, dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts without nulls as a ragged array of bytes, not copied."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Texts without nulls as a ragged array of code points."""
    strings = texts.to_pylist()
    flat = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return flat, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def build_character_table(codes: np.ndarray, describe) -> np.ndarray:
    """A lookup table by code point. `describe` maps an Arrow array of the characters that occur to numpy values."""
    occurs = np.zeros(int(codes.max(initial=0)) + 1, bool)
    occurs[codes] = True
    values = describe(pa.array(map(chr, np.flatnonzero(occurs)), pa.string()))
    table = np.zeros(len(occurs), values.dtype)
    table[occurs] = values
    return table


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A ragged array of bytes as an Arrow array, not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def extract_byte_runs(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """The longest runs of bytes that are `inside`, such as words, and the offsets of each text's runs."""
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[offsets < len(data)]
    begins[firsts] = inside[firsts]
    kept = data[inside]
    runs = to_binary_array(kept, np.append(np.flatnonzero(begins[inside]), len(kept)))
    return runs, lengths_to_offsets(row_sums(begins, offsets, np.int64))
