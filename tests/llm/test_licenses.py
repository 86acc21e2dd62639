import math
import random
import re

import pytest

from kinfold.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from kinfold.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.rows import assert_same_rows

LICENSE_NOTICES = {
    "// RELEASED UNDER THE\n// MIT LICENSE": {"mit"},
    "Licensed to you under the Apache License (Version 2.0)": {"apache-2.0"},
    "Redistribution and use in source and binary forms, with or without any changes, are permitted provided that "
    "the following conditions are met": {"bsd"},
    "under the terms of the GNU Lesser General Public License, version 3": {"lgpl"},
    "Licensed under the Apache License, Version 1.1": set(),
    "License the MIT under": set(),
    "ein Haus mit Garten, under the license of the town": set(),
    "CC-BY, cc by cc by; All Rights Reserved. ÀCC BY, cc byé, all rights": set(),
}


@pytest.fixture(scope="module")
def rows():
    embedded_templates = [
        f"{generate_text(seed, 30)} {template.text} {generate_text(-seed, 9)}"
        for seed, template in enumerate(LICENSE_TEMPLATES)
    ]
    repeated_notices = " ".join(5_000 * ["under the MIT License, all rights reserved"])
    return [
        *enumerate([*embedded_templates, *LICENSE_NOTICES, repeated_notices]),
        *make_edge_case_rows(),
    ]


@pytest.fixture(scope="module")
def scanned(spark, rows):
    scanned_df = scan_licenses(documents(spark, rows))
    assert not re.search("Python|Arrow|Pandas|Exchange", get_executed_plan(scanned_df))
    return scanned_df.collect()


def test_word_counts_and_marker_positions_match_brute_force(rows, scanned):
    expected = [
        (doc_id, len(brute_force.words(text)), brute_force.find_marker_positions(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, row.n_words, row.markers) for row in scanned], expected
    )


def test_detects_each_template_at_correct_offset(scanned):
    licenses_by_doc = {row.doc_id: row.licenses for row in scanned}
    assert all(
        (template.label, 30, 1.0) in licenses_by_doc[doc_id]
        for doc_id, template in enumerate(LICENSE_TEMPLATES)
    )
    assert not any(licenses_by_doc[doc_id] for doc_id, _ in make_edge_case_rows())


def test_modified_notices_match_only_if_key_phrases_are_present(scanned):
    assert {
        row.text: {match.label for match in row.licenses}
        for row in scanned
        if row.text in LICENSE_NOTICES
    } == LICENSE_NOTICES


def test_rare_word_index_has_no_false_negatives(spark):
    template_words = "a b c d e f g h i j".split()
    rng = random.Random(0)
    texts = [
        [
            word if rng.random() < 0.55 + position / 25 else "z"
            for position, word in enumerate(template_words)
        ]
        for _ in range(300)
    ]
    idf = {
        word: math.log(301 / (1 + sum(word in text for text in texts))) + 1
        for word in template_words
    }
    scores = [
        sum(idf.get(word, 0) for word in text) / sum(idf.values()) * ("j" in text)
        for text in texts
    ]
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    scanned_df = scan_licenses(
        docs_df,
        templates=[LicenseTemplate("own", " ".join(template_words), ("j",))],
        slack=0,
    )
    expected = [
        (doc_id, [score] * (score >= 0.7)) for doc_id, score in enumerate(scores)
    ]
    assert_same_rows(scanned_df.select("doc_id", "licenses.score"), expected, digits=5)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
