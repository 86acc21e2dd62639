"""Exact token counts for byte-level BPE vocabularies, using vectorized merges over ragged arrays.

Each chunk of texts is split into pre-tokens, and the distinct pre-tokens are concatenated into one symbol array. In
each iteration, all pre-tokens merge their own lowest-ranked pair in parallel. The remaining symbols are the tokens.

A pre-token needs one iteration per merge rank it uses, which can be thousands for a long run of letters without spaces.
It is therefore first split between any two bytes that no merge joins. The parts are independent, so counts stay exact.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import octet_length

from kinfold.llm.columns import (
    append_struct_fields,
    record,
    make_text_udf,
    sanitize_text,
)
from kinfold.llm.ragged import (
    to_binary_array,
    build_character_table,
    to_code_points,
    lengths_to_offsets,
    row_sums,
    to_utf8_bytes,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
NO_MERGE = np.iinfo(np.int32).max
# Larger chunks have more duplicate pre-tokens, which are merged only once. The working arrays take about
# 40 times the chunk size in memory.
CHUNK_BYTES = 1 << 20
# Most pairs consist of bytes and early merges. Their ranks are stored in a dense lookup table to avoid a binary search.
NUM_COMMON_SYMBOLS = 1_024
OTHER, LETTER, NUMBER, SPACE = range(4)

# Suffixes that form a separate pre-token together with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Unicode's White_Space property.
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


@dataclass(frozen=True)
class BytePairVocabulary:
    """The merge table of a byte-level BPE tokenizer: sorted `pairs`, their `ranks`, and merged ids (`products`) by rank.

    `joinable[a, b]` is true if any merge joins a symbol ending in byte a to a symbol starting with byte b.
    """

    size: int
    byte_symbols: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    joinable: np.ndarray
    special_tokens: tuple[str, ...]

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> "BytePairVocabulary":
        """Load a `tokenizers` JSON file, by default byte_bpe_50k.json in the `TOKENIZER_DIR` directory.

        Only the driver needs the file. Raises `ValueError` if it is not a plain byte-level BPE tokenizer.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        spec = json.loads(path.read_text(encoding="utf-8"))
        if not _is_plain_byte_level_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = spec["model"]["vocab"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        size = max(token_to_id.values()) + 1
        # The last entry is a sentinel greater than every pair, so binary searches always stay in bounds.
        pairs = np.array(
            [token_to_id[left] * size + token_to_id[right] for left, right in merges]
            + [size * size],
            np.int64,
        )
        ranks = np.argsort(pairs).astype(np.int32)
        return cls(
            size=size,
            byte_symbols=np.array(
                [token_to_id[character] for character in _build_byte_alphabet()],
                np.int32,
            ),
            pairs=pairs[ranks],
            ranks=ranks,
            products=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            joinable=_find_mergeable_bytes(merges),
            special_tokens=tuple(
                sorted(
                    (token["content"] for token in spec["added_tokens"]),
                    key=len,
                    reverse=True,
                )
            ),
        )

    def token_count(self, text: Column) -> Column:
        """Return the number of tokens in `text`, which must not be null."""
        return make_text_udf(
            lambda texts: pa.array(self.count(texts)), "BIGINT", CHUNK_BYTES
        )(text)

    def count(self, texts: pa.Array, special_token_index: int = 0) -> np.ndarray:
        """Count the tokens in each text. A special token counts as one token and splits the surrounding text."""
        if special_token_index < len(self.special_tokens):
            parts = pc.split_pattern(texts, self.special_tokens[special_token_index])
            return (
                row_sums(
                    self.count(parts.flatten(), special_token_index + 1) + 1,
                    parts.offsets.to_numpy(),
                    np.int64,
                )
                - 1
            )
        pre_tokens, offsets = pre_tokenize(texts)
        encoded = pre_tokens.dictionary_encode()
        return row_sums(
            self._tokens_in(encoded.dictionary)[encoded.indices.to_numpy()],
            offsets,
            np.int64,
        )

    def _tokens_in(self, pre_tokens: pa.Array) -> np.ndarray:
        """Count the tokens in each pre-token by splitting it where no merge is possible and summing over the parts."""
        data, offsets = to_utf8_bytes(pre_tokens)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        part_offsets = np.flatnonzero(is_boundary)
        return row_sums(
            self._survivors(data, part_offsets),
            np.searchsorted(part_offsets, offsets),
            np.int64,
        )

    def _survivors(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row of bytes until none applies, and return the number of symbols left per row."""
        symbols = self.byte_symbols[data]
        lengths = np.diff(offsets)
        symbol_counts = lengths.copy()
        active_rows = np.arange(len(lengths))
        is_row_end = np.zeros(len(symbols), bool)
        is_row_end[offsets[1:] - 1] = True
        ranks = np.full(len(symbols), NO_MERGE, np.int32)
        stale_indices = np.flatnonzero(~is_row_end)
        while len(active_rows):
            ranks[stale_indices] = self._rank(
                symbols[stale_indices], symbols[stale_indices + 1]
            )
            offsets = lengths_to_offsets(lengths)
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep = target_ranks != NO_MERGE
            left = _drop_overlapping_pairs(
                np.flatnonzero((ranks == target_ranks) & keep)
            )

            symbols[left], ranks[left], is_row_end[left] = (
                self.products[ranks[left]],
                NO_MERGE,
                is_row_end[left + 1],
            )
            is_merged = np.zeros(len(symbols), bool)
            is_merged[left], keep[left + 1] = True, False
            symbol_counts[active_rows] = lengths = lengths - np.diff(
                np.searchsorted(left, offsets)
            )

            active_rows = active_rows[min_ranks != NO_MERGE]
            lengths = lengths[min_ranks != NO_MERGE]
            symbols = symbols[keep]
            ranks = ranks[keep]
            is_row_end = is_row_end[keep]
            is_merged = is_merged[keep]
            stale_indices = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & ~is_row_end[:-1]
            )
        return symbol_counts

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._common_ranks.take(left * NUM_COMMON_SYMBOLS + right, mode="clip")
        rare_indices = np.flatnonzero(np.maximum(left, right) >= NUM_COMMON_SYMBOLS)
        pairs = left[rare_indices].astype(np.int64) * self.size + right[rare_indices]
        positions = np.searchsorted(self.pairs, pairs)
        ranks[rare_indices] = np.where(
            self.pairs[positions] == pairs, self.ranks[positions], NO_MERGE
        )
        return ranks

    @cached_property
    def _common_ranks(self) -> np.ndarray:
        left, right = np.divmod(self.pairs[:-1], self.size)
        is_common = np.maximum(left, right) < NUM_COMMON_SYMBOLS
        table = np.full((NUM_COMMON_SYMBOLS, NUM_COMMON_SYMBOLS), NO_MERGE, np.int32)
        table[left[is_common], right[is_common]] = self.ranks[:-1][is_common]
        return table


def count_tokens(
    docs: DataFrame, vocabulary: BytePairVocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Append `n_bytes` (UTF-8) and `n_tokens`, both 0 for null or empty text. Does not shuffle.

    No BOS or EOS token is added and nothing is truncated. A task holds one chunk, or one oversized text, in memory.
    """
    text = sanitize_text(text_col)
    return append_struct_fields(
        docs,
        record(
            n_bytes=octet_length(text).cast("long"),
            n_tokens=vocabulary.token_count(text),
        ),
    )


def pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts as a byte-level pre-tokenizer does. Return the pre-tokens and each text's offsets into them.

    A pre-token is a contraction, or a run of letters, numbers, whitespace or other characters. The last whitespace
    character before a run is split off: a space is prepended to that run, and any other becomes its own pre-token.
    """
    code_points, text_offsets = to_code_points(texts)
    num_chars = len(code_points)
    char_classes = build_character_table(code_points, _classify_characters)[code_points]
    is_text_start = np.zeros(num_chars + 1, bool)
    is_text_start[text_offsets] = True

    is_boundary = is_text_start.copy()
    is_boundary[1:num_chars] |= char_classes[1:] != char_classes[:-1]
    last_spaces = np.flatnonzero(
        (char_classes == SPACE) & is_boundary[1:] & ~is_text_start[1:]
    )
    is_boundary[last_spaces] = True
    is_boundary[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:num_chars])
    for suffix in CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(suffix, 1):
            starts = starts[~is_text_start[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True

    data, _ = to_utf8_bytes(texts)
    byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, byte_offsets[boundaries]), np.searchsorted(
        boundaries, text_offsets
    )


def _classify_characters(characters: pa.Array) -> np.ndarray:
    conditions = {
        LETTER: pc.utf8_is_alpha(characters),
        NUMBER: pc.utf8_is_numeric(characters),
        SPACE: pc.match_substring_regex(characters, WHITESPACE_PATTERN),
    }
    masks = [
        condition.to_numpy(zero_copy_only=False) for condition in conditions.values()
    ]
    return np.select(masks, list(conditions), OTHER).astype(np.uint8)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions, as in "aaaa", starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible in Latin-1, else the next code point from 256."""
    fallback_code_points = iter(range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else chr(next(fallback_code_points))
        )
        for byte in range(256)
    ]


def _find_mergeable_bytes(merges: list[list[str]]) -> np.ndarray:
    char_to_byte = {
        character: byte for byte, character in enumerate(_build_byte_alphabet())
    }
    is_mergeable = np.zeros((256, 256), bool)
    for left, right in merges:
        is_mergeable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return is_mergeable


def _is_plain_byte_level_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
