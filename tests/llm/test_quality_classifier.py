"""Test k-NN voting against a brute-force search, and held-out accuracy on the sample data."""

import zlib

import numpy as np
import pytest

from rigwatch.llm.quality_classifier import (
    KnnModel,
    fit_knn_model,
    quality_predictions,
    score_quality,
)
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.corpora import corpus, random_vocabulary_text, read_sample_table


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def test_blockwise_votes_match_brute_force_search():
    rng = np.random.default_rng(0)
    examples = rng.normal(size=(3000, 6))
    queries = rng.normal(size=(800, 6))
    labels = rng.integers(0, 2, 3000)
    expected = []
    for query in queries:
        nearest = np.argsort(examples @ query)[-7:]
        expected.append(np.average(labels[nearest], weights=examples[nearest] @ query))
    assert KnnModel(np.eye(6), examples, labels).vote(queries, 7) == pytest.approx(
        expected
    )


def test_vote_includes_tied_neighbours_and_excludes_negative_similarities():
    model = KnnModel(
        np.eye(2),
        np.array([[1.0, 0], [1, 0], [0, 1], [0, 1]]),
        np.array([1.0, 0, 1, 1]),
    )
    assert model.vote(np.array([[1.0, 0], [0, 1], [-1, -1]]), 1).tolist() == [
        0.5,
        1.0,
        0.75,
    ]


def test_model_fit_on_bounded_deterministic_sample_detects_low_quality_text(spark):
    def make_low_quality_text(seed):
        words = random_vocabulary_text("news", seed, 80).split()
        return " | ".join(words) if seed % 4 == 1 else " ".join(words[:5] * 16)

    docs_df = corpus(
        spark,
        [
            (
                make_low_quality_text(seed)
                if seed % 2
                else random_vocabulary_text("news", seed, 80)
            )
            for seed in range(300)
        ],
    )
    labels_df = make_labels_df(
        spark,
        [(doc_id, 1 - doc_id % 2) for doc_id in [*range(200), *range(1000, 3000)]],
    )
    model = fit_knn_model(docs_df, labels_df, max_examples=120)
    assert len(model.labels) == 120
    assert np.array_equal(
        fit_knn_model(docs_df.repartition(2), labels_df, max_examples=120).vectors,
        model.vectors,
    )
    assert all(
        abs(score - (1 - doc_id % 2)) < 0.2
        for doc_id, score in collect_rows(score_quality(docs_df, model, k=9))
    )


def test_edge_case_rows_and_labels_have_defined_scores(spark, awkward, empty):
    labels_df = make_labels_df(
        spark, [(0, 0), (1, 0), (3, None), (None, 0), (5, 1), (5, 1), (6, 1)]
    )
    model = fit_knn_model(awkward, labels_df)
    assert model.labels.tolist() == [1, 1]
    blank_ids = (0, 1, 2, None)
    non_blank_ids = (3, 4, 5, 5, 6, 6, None)
    for fitted_model, score in [
        (model, 1.0),
        (fit_knn_model(empty, make_labels_df(spark, [])), 0.5),
    ]:
        assert_rows_equal(
            score_quality(awkward, fitted_model),
            [(doc_id, 0.0) for doc_id in blank_ids]
            + [(doc_id, score) for doc_id in non_blank_ids],
        )
    assert score_quality(empty, model).isEmpty()


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_held_out_predictions_meet_minimum_recall(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_table(data_dir, "labels")
    }
    predictions = collect_rows(quality_predictions(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, held_out, _, _ in predictions
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for _, _, score, predicted in predictions
    )
    for label, min_recall in [(1, 0.99), (0, 0.9)]:
        is_correct = [
            predicted == label
            for doc_id, held_out, _, predicted in predictions
            if held_out and true_labels.get(doc_id) == label
        ]
        assert sum(is_correct) >= min_recall * len(is_correct)
