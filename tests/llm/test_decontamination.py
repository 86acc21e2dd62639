import random

import pytest

from kinfold.llm.decontamination import build_contamination_report, drop_contaminated
from kinfold.llm.inverted_index import build_index, search_index
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.rows import assert_same_rows

BENCHMARK_TEXT = generate_text("item", 20)
BENCHMARK_ITEMS = [
    (2, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (10, BENCHMARK_TEXT),
    (3, "Short Élan"),
    (4, None),
    (5, "?!"),
    (None, generate_text("unnamed", 13)),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def build_expected_report(rows, benchmark_ngrams):
    counts = [
        (doc_id, *brute_force.measure_contamination(text, benchmark_ngrams))
        for doc_id, text in rows
    ]
    return [
        (doc_id, n_words, n_hit, items, n_hit > 0 and 20 * n_hit >= n_words)
        for doc_id, n_words, n_hit, items in counts
    ]


@pytest.fixture(scope="module")
def rows():
    benchmark_words = BENCHMARK_TEXT.split()
    texts = [
        f"{generate_text(1, 240)}, {BENCHMARK_TEXT.upper()}",
        f"{generate_text(2, 241)} {'-'.join(benchmark_words)}",
        " ".join(benchmark_words[:12]),
        " ".join(benchmark_words[12:]),
        "a short élan, a SHORT Élan",
        generate_text("unnamed", 13),
        f"{generate_text('filler', 100_000)} {BENCHMARK_TEXT}",
    ]
    return [
        *enumerate(texts),
        *make_edge_case_rows(),
        (None, BENCHMARK_TEXT),
        (9020, BENCHMARK_TEXT),
        (9020, BENCHMARK_TEXT),
    ]


def test_report_handles_edge_case_documents_and_benchmark_items(spark, rows):
    report_df = build_contamination_report(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)
    )
    actual_df = report_df.select("doc_id", "n_words", "n_hit", "items", "contaminated")
    assert_same_rows(
        actual_df,
        build_expected_report(
            rows, brute_force.build_benchmark_ngrams(BENCHMARK_ITEMS)
        ),
    )


def test_drops_only_contaminated_rows(spark, rows):
    expected_report = build_expected_report(
        rows, brute_force.build_benchmark_ngrams(BENCHMARK_ITEMS)
    )
    clean_rows = [
        row for row, report_row in zip(rows, expected_report) if not report_row[-1]
    ]
    assert_same_rows(
        drop_contaminated(documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS)),
        documents(spark, clean_rows),
    )


def test_phrase_and_proximity_matches_with_high_frequency_words(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(0, 25))))
        for doc_id in range(150)
    ]
    items = [
        (item_id, " ".join(rng.choices("abcde", k=rng.randint(1, 9))))
        for item_id in range(25)
    ]
    benchmark_ngrams = brute_force.build_benchmark_ngrams(items, 5)
    report_df = build_contamination_report(
        documents(spark, rows), benchmark(spark, items), window=5, slop=2
    )
    expected = [
        (
            *report_row,
            sorted(
                brute_force.find_proximity_matches(text, benchmark_ngrams, 2)
                - set(report_row[3])
            ),
        )
        for (_, text), report_row in zip(
            rows, build_expected_report(rows, benchmark_ngrams)
        )
    ]
    assert_same_rows(
        report_df.select(
            "doc_id", "n_words", "n_hit", "items", "contaminated", "near_items"
        ),
        expected,
    )


def test_searches_persisted_index_in_blocks(spark, folder):
    index = build_index(
        documents(spark, [(1, "x a b c d y c z d e"), (2, "e")]), folder / "index"
    )
    matches_df = search_index(
        index,
        benchmark(spark, [(7, "a b c d"), (8, "c d e")]),
        window=3,
        slop=1,
        block_characters=8,
    )
    expected = [(1, "7", True, 1, 5), (1, "8", False, 6, 10)]
    assert_same_rows(
        matches_df.select("key.id", "item_id", "exact", "start", "end"), expected
    )


def test_report_handles_empty_inputs(spark):
    assert (
        build_contamination_report(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    report_df = build_contamination_report(
        documents(spark, [(1, BENCHMARK_TEXT), (2, None)]), benchmark(spark, [])
    )
    assert_same_rows(
        report_df.select("doc_id", "n_words", "contaminated"),
        [(1, 20, False), (2, 0, False)],
    )
