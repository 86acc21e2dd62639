import numpy as np
import pytest

from kinfold.llm import quality
from kinfold.llm.quality import ClassDensity, score_quality, train_quality_model
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

# Synthetic corruptions used to generate low-quality test documents.
TEXT_CORRUPTIONS = (
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(len(words) * words[:1]),
    lambda words: " | ".join(words),
    lambda words: "\n".join(len(words) // 4 * [" ".join(words[:4])]),
)


def example(number):
    text = generate_text(number, 30 + number % 200)
    return number, (
        TEXT_CORRUPTIONS[number // 4 % len(TEXT_CORRUPTIONS)](text.split())
        if number % 4 == 0
        else text
    )


def labels(spark, rows):
    return spark.createDataFrame(
        [(*row, "extra") for row in rows], "doc_id BIGINT, quality INT, text STRING"
    )


def trained_model(spark):
    label_rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400)] + [
        (1, None),
        (None, 0),
        (2, 1),
        (3, 7),
        (9000, 0),
    ]
    return train_quality_model(
        documents(spark, [*map(example, range(400)), *make_edge_case_rows()]),
        labels(spark, label_rows),
    )


@pytest.fixture(scope="module")
def model(spark):
    return trained_model(spark)


def test_shuffle_join_and_broadcast_join_train_same_model(spark, model, monkeypatch):
    monkeypatch.setattr(quality, "MAX_BROADCAST_KEYS", 0)
    shuffle_join_model = trained_model(spark)
    assert shuffle_join_model.prior == model.prior
    for density, expected in zip(
        shuffle_join_model.densities, model.densities, strict=True
    ):
        assert density.mean == pytest.approx(
            expected.mean
        ) and density.whitener == pytest.approx(expected.whitener)


def test_classifies_held_out_documents(spark, model):
    scored_rows = score_quality(
        documents(spark, map(example, range(1_000, 1_300))), model
    ).collect()
    assert (
        np.mean([(row.score >= 0.3) == (row.doc_id % 4 > 0) for row in scored_rows])
        > 0.98
    )


def test_unseen_corruption_type_scores_low(spark):
    train_ids = [doc_id for doc_id in range(200) if doc_id % 16 != 12]
    model = train_quality_model(
        documents(spark, map(example, train_ids)),
        labels(spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in train_ids]),
    )
    assert all(
        row.score < 0.3
        for row in score_quality(
            documents(spark, map(example, range(12, 200, 16))), model
        ).collect()
    )


def test_returns_probability_for_every_edge_case_row(spark, model):
    scored_rows = score_quality(
        documents(spark, make_edge_case_rows()), model
    ).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert {row.score for row in scored_rows if not (row.text or "").strip()} == {0}
    assert (
        len(
            {row.score for row in scored_rows if row.text == generate_text("twice", 40)}
        )
        == 1
    )


@pytest.mark.parametrize(("marks", "prior"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, prior):
    docs_df = documents(spark, map(example, range(3)))
    prior_only_model = train_quality_model(docs_df, labels(spark, marks))
    assert {
        row.score for row in score_quality(docs_df, prior_only_model).collect()
    } == {prior}
    assert score_quality(documents(spark, []), prior_only_model).collect() == []


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(spark, map(example, range(2)))
    scored_rows = score_quality(
        docs_df, train_quality_model(docs_df, labels(spark, [(0, 0), (1, 1)]))
    ).collect()
    assert all(round(row.score) == row.doc_id for row in scored_rows)


def test_log_density_from_cached_factor_matches_gaussian_formula():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(5, 4))
    covariance = np.cov(rng.normal(size=(4, 30)))
    squared_mahalanobis = [
        point @ np.linalg.solve(covariance, point) for point in points - 1
    ]
    expected = np.log(0.2) - 0.5 * (
        np.linalg.slogdet(covariance)[1] + np.array(squared_mahalanobis)
    )
    assert ClassDensity.of(np.ones(4), covariance, 0.2).log_density(
        points
    ) == pytest.approx(expected)
