"""Tests for secret detection and redaction. All keys and passwords are synthetic."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import array, col, collect_list, inline

from kinfold.llm.randomness import ENCODINGS, infer_encoding, randomness_p_value
from kinfold.llm.secrets import (
    P_VALUE_BINS_PER_DECADE,
    compute_fdr_thresholds,
    score_candidate_tokens,
    redact_secrets,
    scan_secrets,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.rows import assert_same_rows

FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "APIKEY",
    "ſecret",
    ":",
    "=",
    " ",
    '"',
    "'",
    "abc",
    "😀é",
    "\n",
    "AKIA",
]
FRAGMENTS += ["0123456789ab", "ABCDEFGH12345678", "token=", "secret: ", "x.y-z_"]
NON_SECRET_STRINGS = [
    "getElementsByTagName2Fast",
    "AbstractSingletonProxyFactoryBean2",
    "src/main/java/org/example/Http2Client",
    "Quarterly_Report_2024_Final_Version",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "aA1aA1aA1aA1aA1aA1aA1aA1aA1",
    "Donaudampfschifffahrtsgesellschaft",
    "12345678901234567890123",
    "-" * 40,
]


def generate_random_key(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length))


@pytest.fixture(scope="module")
def keys():
    rng = random.Random(0)
    return [
        generate_random_key(rng, string.ascii_letters + string.digits, length)
        for length in 100 * (24, 32, 64)
    ]


@pytest.fixture(scope="module")
def rows(keys):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(300)] + [
        "token:token:abcdefg"
    ]
    texts += [
        " é ".join(5_000 * ["token=abcdef", "0f9a3c71be52d8460a9c3e1b"]),
        *(f"see {token} here" for token in keys + NON_SECRET_STRINGS),
    ]
    return [*enumerate(texts), *make_edge_case_rows()]


@pytest.fixture(scope="module")
def scanned(spark, rows):
    scanned_df = scan_secrets(documents(spark, rows))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(scanned_df))
    return scanned_df.collect()


def test_detects_known_patterns_at_correct_offsets(rows, scanned):
    actual = [
        (row.doc_id, [span for span in row.secrets if span.kind != "random"])
        for row in scanned
    ]
    assert_same_rows(
        actual,
        [(doc_id, brute_force.find_known_secrets(text)) for doc_id, text in rows],
    )


def test_assignment_span_covers_full_match_and_detection_depends_on_value(spark):
    cases = {
        f'😀 Token = "{"0a1b" * 6}"': [("assign", 2, 35), ("hex", 11, 35)],
        "password=abcde secret:abcdef": [("assign", 15, 28)],
    }
    assert_same_rows(
        scan_secrets(documents(spark, enumerate(cases))).select("text", "secrets"),
        list(cases.items()),
    )


def test_detects_random_keys_and_ignores_non_random_tokens(keys, scanned):
    detected_tokens = {
        row.text[span.start : span.end]
        for row in scanned
        for span in row.secrets
        if span.kind == "random"
    }
    assert len(detected_tokens & set(keys)) >= 0.95 * len(
        keys
    ) and not detected_tokens & set(NON_SECRET_STRINGS)


def test_random_token_p_values_are_approximately_uniform_in_every_encoding(spark):
    rng = random.Random(2)
    tokens = [
        (generate_random_key(rng, "".join(char_classes), 48),)
        for char_classes in ENCODINGS.values()
        for _ in range(400)
    ]
    encodings_df = spark.createDataFrame(tokens, "token STRING").select(
        "token", inline(array(infer_encoding(col("token"))))
    )
    p_values_df = (
        encodings_df.dropna()
        .groupBy("name")
        .agg(collect_list(randomness_p_value(col("token"), col("classes"))))
    )
    p_values_by_encoding = dict(p_values_df.collect())
    assert set(p_values_by_encoding) == set(ENCODINGS)
    for p_values in map(np.array, p_values_by_encoding.values()):
        assert (
            0.01 < (p_values < 0.05).mean() < 0.1
            and 0.38 < (p_values < 0.5).mean() < 0.62
        )


def test_fdr_thresholds_match_benjamini_hochberg(spark, keys):
    docs_df = documents(spark, enumerate(keys + 20 * NON_SECRET_STRINGS))
    bins_df = (
        docs_df.select(inline(score_candidate_tokens(col("text"))))
        .groupBy("stratum")
        .agg(collect_list("step"))
    )
    expected = {}
    for stratum, p_value_bins in bins_df.collect():
        for rank, p_value_bin in enumerate(sorted(p_value_bins, reverse=True), 1):
            if 10 ** (-p_value_bin / P_VALUE_BINS_PER_DECADE) <= 0.05 * rank / len(
                p_value_bins
            ):
                expected[stratum] = p_value_bin
    assert (
        len(expected) > 2
        and compute_fdr_thresholds(docs_df, col("text"), 0.05) == expected
    )


def test_redacts_secret_spans_and_preserves_other_text(spark, keys):
    cases = {
        f'😀 token = "{"0a1b" * 8}" and {keys[1]}.': '😀 token = "[SECRET]" and [SECRET].',
        f"AKIA{'1234' * 7}abcd password:hunter22": "[SECRET] password:[SECRET]",
        generate_text(1, 50): generate_text(1, 50),
        "": "",
        None: None,
    }
    assert_same_rows(
        redact_secrets(documents(spark, enumerate(cases))),
        documents(spark, enumerate(cases.values())),
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_secrets(documents(spark, [])).collect() == []
