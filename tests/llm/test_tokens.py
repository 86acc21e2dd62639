import os
import random
import sys
from pathlib import Path
from string import ascii_lowercase, digits, punctuation

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kinfold.llm.tokens import (
    DEFAULT_VOCABULARY,
    BytePairVocabulary,
    count_tokens,
    pre_tokenize,
)
from tests.llm.corpus import documents, make_edge_case_rows, get_executed_plan
from tests.rows import assert_same_rows

EDGE_CASE_FRAGMENTS = [
    *"'stmdlrevS a1é中😀!\n\t\xa0\x1c ²",
    "'ll",
    "'re",
    "  ",
    "<|endoftext|>",
    "<|endoftext",
    "aaaa",
    "===",
    "the",
]
ALPHABETS = [
    ascii_lowercase,
    "ACGT",
    digits,
    punctuation,
    " \n\t",
    "наостипр",
    "の一是不了人",
]


@pytest.fixture(scope="module")
def vocabulary():
    return BytePairVocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_token_counts_match_reference_tokenizer(vocabulary, library, texts):
    expected = [len(library.encode(text, add_special_tokens=False)) for text in texts]
    assert vocabulary.count(pa.array(texts)).tolist() == expected


@pytest.mark.parametrize("alphabet", ALPHABETS)
def test_count_for_long_pre_token_matches_reference_tokenizer(
    vocabulary, library, alphabet
):
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    assert vocabulary.count(pa.array([text])).tolist() == [len(library.encode(text))]


def test_text_without_whitespace_needs_few_merge_steps(vocabulary, monkeypatch):
    rank_calls = []
    original_rank = BytePairVocabulary._rank

    def spy_rank(self, left, right):
        rank_calls.append(len(left))
        return original_rank(self, left, right)

    monkeypatch.setattr(BytePairVocabulary, "_rank", spy_rank)
    vocabulary.count(
        pa.array(["".join(random.Random(0).choices(ascii_lowercase, k=200_000))])
    )
    assert 0 < len(rank_calls) < 200


def test_pre_tokenization_matches_reference_tokenizer_across_unicode_planes(library):
    characters = [
        chr(code_point)
        for code_point in [*range(0x3000), *range(0x3000, sys.maxunicode, 13)]
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{character}1{character}!{character}" for character in characters)
    expected = [
        text[start:end].encode()
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert pre_tokenize(pa.array([text]))[0].to_pylist() == expected


def test_counts_edge_case_rows_without_truncation_or_shuffle(
    spark, vocabulary, library
):
    counts_df = count_tokens(documents(spark, make_edge_case_rows()), vocabulary)
    expected = [
        (doc_id, len((text or "").encode()), len(library.encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert (
        "Exchange" not in get_executed_plan(counts_df)
        and count_tokens(documents(spark, []), vocabulary).collect() == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairVocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
