"""Tests the built-in corpus jobs on the sample tables, and the pipeline on a corpus with one case per stage."""

import hashlib
import html
import re
import zlib
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kinfold.llm import reports
from kinfold.sources.tables import write_table
from tests.llm import brute_force
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.rows import assert_same_rows


def read_column_pairs(data_dir, table, key_column, value_column):
    columns = pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()
    return list(zip(columns[key_column], columns[value_column]))


def digest(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_pairs(sample_dir, "documents", "doc_id", "text")


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("item", 30))], "item_id BIGINT, text STRING"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize(("split_bytes", "dealt_out"), [(1, False), (4 << 20, True)])
def test_repartitions_only_small_tables_on_any_file_system(
    spark, sample_dir, monkeypatch, split_bytes, dealt_out
):
    monkeypatch.setattr(reports, "SMALLEST_SPLIT_BYTES", split_bytes)
    session = spark.newSession()
    session.conf.set(
        "fs.viewfs.mounttable.elsewhere.link./tables",
        Path(sample_dir).resolve().as_uri(),
    )
    assert (
        "Exchange"
        in get_executed_plan(
            reports.read_text_table(session, "viewfs://elsewhere/tables")
        )
    ) == dealt_out


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {doc_id: brute_force.fingerprint(text) for doc_id, text in texts}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.find_connected_components(
            fingerprints
        ).items()
    ]
    assert_same_rows(reports.near_duplicates(spark, sample_dir), expected)


def test_document_secrets(spark, sample_dir, texts):
    secrets_by_doc = {
        doc_id: brute_force.find_known_secrets(text) for doc_id, text in texts
    }
    expected = [
        (
            doc_id,
            sum(kind == "hex" for kind, _, _ in spans),
            digest("{}:{}:{}".format(*span) for span in spans),
        )
        for doc_id, spans in secrets_by_doc.items()
    ]
    assert_same_rows(
        reports.document_secrets(spark, sample_dir).select(
            "doc_id", "n_hex", "base_sha256"
        ),
        expected,
    )


def test_document_licenses(spark, sample_dir, texts):
    markers_by_doc = {
        doc_id: brute_force.find_marker_positions(text) for doc_id, text in texts
    }
    expected = [
        (
            doc_id,
            len(markers),
            max((position for _, position in markers), default=None),
            ",".join(sorted(dict(markers))),
        )
        for doc_id, markers in markers_by_doc.items()
    ]
    report_df = reports.document_licenses(spark, sample_dir)
    assert_same_rows(
        report_df.select("doc_id", "n_base", "last_word", "base_labels"), expected
    )


def test_benchmark_contamination(spark, sample_dir, texts):
    ngrams = brute_force.build_benchmark_ngrams(
        read_column_pairs(sample_dir, "benchmark", "item_id", "text")
    )
    contamination_by_doc = {
        doc_id: brute_force.measure_contamination(text, ngrams)
        for doc_id, text in texts
    }
    expected = [
        (doc_id, num_words, num_matched, len(item_ids), digest(item_ids))
        for doc_id, (num_words, num_matched, item_ids) in contamination_by_doc.items()
    ]
    assert_same_rows(
        reports.benchmark_contamination(spark, sample_dir).drop(
            "contaminated", "n_near_items"
        ),
        expected,
    )


def test_page_texts(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = read_column_pairs(sample_dir, "pages", "page_id", "html")
    expected = [
        (page_id, extract_article(page), len(extract_article(page)))
        for page_id, page in pages
    ]
    assert_same_rows(reports.page_texts(spark, sample_dir).drop("url"), expected)


def test_packed_sequences_match_token_counts(spark, sample_dir):
    packed_totals = (
        reports.packed_sequences(spark, sample_dir)
        .groupBy("doc_id")
        .sum("piece_tokens")
        .collect()
    )
    expected = [
        (doc_id, num_tokens, num_tokens > 1_024) for doc_id, num_tokens in packed_totals
    ]
    assert_same_rows(reports.token_counts(spark, sample_dir).drop("n_bytes"), expected)


def test_embedding_neighbours(spark, sample_dir):
    vectors = dict(read_column_pairs(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = {
        (vec_id, *pair)
        for vec_id in vectors
        if vec_id % 20 == 0
        for pair in brute_force.nearest(vectors, vec_id, 20)
    }
    actual = reports.embedding_neighbours(spark, sample_dir).drop("rank").collect()
    assert len(actual) == len(expected) and len(
        expected & set(map(tuple, actual))
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("job", "table", "label", "prediction", "fold"),
    [
        (reports.document_languages, "documents", "lang", "lang_pred", (2, 4)),
        (reports.document_quality, "labels", "quality", "predicted", (0, 5)),
    ],
)
def test_classifier_accuracy_on_held_out_documents(
    spark, sample_dir, job, table, label, prediction, fold
):
    true_labels = dict(read_column_pairs(sample_dir, table, "doc_id", label))
    rows = job(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % fold[1] == fold[0])
        for row in rows
    )
    is_correct = [
        row[prediction] == true_labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_each_stage_processes_previous_stage_output(spark, folder, data_dir):
    clean_rows = [
        (100 * lang_index + n, generate_text(n, 60, lang), lang)
        for lang_index, lang in enumerate(SYLLABLES)
        for n in range(30)
    ]
    # The password is a dummy test value.
    dirty_rows = [
        (1000, clean_rows[0][1].upper()),
        (1001, generate_text("item", 30)),
        (1002, f"{generate_text('own', 60)} password=hunter22"),
    ]
    docs = documents(
        spark,
        clean_rows
        + dirty_rows
        + [row for row in make_edge_case_rows() if row[0] not in (9004, 9006)],
    )
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_table(stage(spark, docs, data_dir), folder / name)
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                row.doc_id
                for row in docs.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            )
        )
        docs = output_df
    assert dropped_ids == [[9000, 9001, 9002, 9003], [1000, 9020], [1001], []]
    masked_text = f"{generate_text('own', 60)} password=[SECRET]"
    assert_same_rows(
        docs.filter("doc_id = 1002").select("text", "n_chars"),
        [(masked_text, len(masked_text))],
    )
    packing_plan_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert_same_rows(
        packing_plan_df.filter("piece_start = 0").select("doc_id"),
        docs.select("doc_id"),
    )


def test_pipeline_handles_empty_corpus_and_cleans_up_scratch_dirs(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(checkpoint_dir.glob("*-scratch-*"))
    assert corpus_pipeline.run(spark, data_dir).collect() == []
    assert set(checkpoint_dir.glob("*-scratch-*")) == scratch_dirs_before


def test_failed_run_resumes_from_first_incomplete_stage(spark, data_dir, monkeypatch):
    documents(spark, [(1, "one"), (2, "two"), (3, "three")]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    started_stages = []
    output_dir = f"{data_dir}/output"

    def run_filters(**conditions):
        def filter_stage(name, spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(conditions[name])

        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, partial(filter_stage, name)) for name in conditions],
        )
        return corpus_pipeline.run(spark, data_dir, output_dir)

    with pytest.raises(Exception, match="cut short"):
        run_filters(
            first="doc_id > 1", second="IF(doc_id = 3, raise_error('cut short'), true)"
        )
    assert_same_rows(
        run_filters(first="doc_id > 1", second="doc_id < 3").select("doc_id"), [(2,)]
    )
    assert started_stages == ["first", "second", "second"]
    with pytest.raises(ValueError, match="cannot resume"):
        corpus_pipeline.run(spark, f"{data_dir}/other", output_dir)
