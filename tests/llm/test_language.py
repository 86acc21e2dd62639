import numpy as np
import pyarrow as pa
import pytest

from kinfold.llm.language import (
    FtrlConfig,
    count_ngrams,
    fit_temperature,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
)
from tests.rows import assert_same_rows

TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 3 + doc_id, lang), lang)
    for lang in SYLLABLES
    for doc_id in range(60)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(1, None, "xx"), (2, "123", "xx"), (3, generate_text(0, 20), None)]
    return train_language_model(
        documents(spark, TRAINING_ROWS + 200 * TRAINING_ROWS[:1] + invalid_rows),
        max_examples=120,
    )


def test_identifies_held_out_texts_without_shuffle(spark, model):
    held_out_rows = [
        (doc_id, generate_text(-doc_id, 8, lang), lang)
        for lang in SYLLABLES
        for doc_id in range(1, 40)
    ]
    predictions_df = identify_languages(documents(spark, held_out_rows), model)
    assert model.languages == (
        "de",
        "en",
        "ru",
    ) and "Exchange" not in get_executed_plan(predictions_df)
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions_df.collect()
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = identify_languages(documents(spark, make_edge_case_rows()), model).collect()
    assert len(rows) == len(make_edge_case_rows()) and {row["a.b"] for row in rows} == {
        "extra"
    }
    for row in rows:
        assert ((row.lang_pred, row.score) == ("und", 0)) == (
            not any(map(str.isalpha, row.text or ""))
        )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 2_000)} {generate_text(1, 120_000, 'de')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "de"
    )


def test_filter_drops_unidentified_and_unselected_languages(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(-1, 30)),
            (2, generate_text(-1, 30, "de")),
            (3, "漢字"),
            (4, "42"),
            (5, None),
        ],
    )
    assert_same_rows(filter_by_language(docs_df, model), docs_df.filter("doc_id < 3"))
    assert_same_rows(
        filter_by_language(docs_df, model, languages=["de"]),
        docs_df.filter("doc_id = 2"),
    )


def test_untrained_model_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    untrained_model = train_language_model(documents(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, "?")])
    assert_same_rows(
        identify_languages(docs_df, untrained_model).select("lang_pred", "score"),
        2 * [("und", 0.0)],
    )
    assert_same_rows(
        filter_by_language(docs_df, untrained_model).select("doc_id"), [(1,)]
    )


def test_ngrams_are_extracted_from_lowercased_words():
    ngrams = count_ngrams(pa.array(["Ab, ab!", "", "ab"]))
    assert np.diff(ngrams.offsets).tolist() == [
        len(["a", "b", " a", "ab", "b ", " ab", "ab "]),
        0,
        7,
    ]
    assert ngrams.buckets[:7].tolist() == ngrams.buckets[
        7:
    ].tolist() and ngrams.values.tolist() == 7 * [2] + 7 * [1]


def test_stronger_l1_penalty_gives_sparser_weights():
    features = count_ngrams(pa.array([text for _, text, _ in TRAINING_ROWS])).tf_idf(
        np.ones(1 << 18, np.float32)
    )
    labels = np.repeat(range(3), 60)
    row_indices = np.arange(180)
    nnz_without_l1, nnz_with_l1 = (
        np.count_nonzero(FtrlConfig(l1=l1).fit(features, labels, row_indices, 3))
        for l1 in (0, 0.5)
    )
    assert 0 < nnz_with_l1 < nnz_without_l1 / 2


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)
