"""Tests for the quality classifier: solver convergence to known optima and held-out accuracy."""

import random
import zlib

import numpy as np
import pytest

from kerbstone.llm import classifier, queries
from kerbstone.llm.classifier import NaiveBayesSvm, log_count_ratios
from kerbstone.llm.linear import fit_hinge, fit_sigmoid, sigmoid
from kerbstone.session import create_local_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, write_corpus
from tests.support import assert_rows, get_data_dir, read_rows

SMALL_CLASSIFIER = NaiveBayesSvm(feature_bits=16)


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, label long")


def make_feature_vectors(points):
    return [(np.arange(len(point)), np.array(point, float)) for point in points]


def test_fit_hinge_finds_maximum_margin():
    rows = make_feature_vectors([(2, 0), (4, 1), (-2, 0), (-5, 1)])
    weights, bias = fit_hinge(rows, np.array([1, 1, 0, 0]), 2, cost=10, tolerance=1e-9)
    assert [*weights, bias] == pytest.approx([0.5, 0, 0], abs=1e-6)


def test_fit_hinge_minimizes_objective_on_noisy_labels(caplog):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    classes = points @ [1, -1, 0] + rng.normal(size=80) > 0.5
    solution = np.append(
        *fit_hinge(
            make_feature_vectors(points), classes, 3, 0.5, 1e-7, max_epochs=100_000
        )
    )

    def objective(params):
        margins = np.where(classes, 1, -1) * (points @ params[:3] + params[3])
        return params @ params / 2 + 0.5 * np.maximum(1 - margins, 0).sum()

    perturbations = rng.normal(scale=0.01, size=(500, 4))
    assert objective(solution) <= min(
        objective(solution + delta) for delta in perturbations
    )
    fit_hinge(make_feature_vectors(points), classes, 3, 0.5, max_epochs=1)
    assert "had not settled" in caplog.text


def test_platt_scaling_recovers_known_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=50_000)
    classes = rng.random(50_000) < sigmoid(2 * margins - 1)
    assert fit_sigmoid(margins, classes) == pytest.approx((2, -1), abs=0.06)


def test_log_count_ratios_use_relative_frequencies():
    ratios = log_count_ratios(
        np.array([[100, 300, 600, 0], [9000, 3000, 18_000, 0]]), 1e-6
    )
    assert ratios == pytest.approx([np.log(3), -np.log(3), 0, 0], abs=0.01)


@pytest.mark.parametrize("bounded", [False, True])
def test_learns_word_order_with_and_without_sampling(spark, monkeypatch, bounded):
    rng = random.Random(0)
    phrases = ["bad not good", "good not bad"]
    texts = [
        f"{generate_text(rng.random(), 8)} {phrases[i % 2]} {generate_text(i, 8)}"
        for i in range(600)
    ]
    docs = documents(spark, enumerate(texts))
    estimator = SMALL_CLASSIFIER
    if bounded:
        monkeypatch.setattr(classifier, "_MAX_BROADCAST_LABELS", 0)
        estimator = NaiveBayesSvm(feature_bits=16, max_fit_rows=90)
    model = estimator.fit(
        docs, labels(spark, [(doc_id, doc_id % 2) for doc_id in range(400)])
    )
    held_out_scores = model.score(docs.where("doc_id >= 400")).collect()
    assert all((score > 0.5) == doc_id % 2 for doc_id, score in held_out_scores)


@pytest.mark.parametrize(
    "marks",
    [[(5, 1)], [(5, 1), (5, 1), (10, 0), (1, 0), (2**62, 1), (None, 0), (4, None)]],
)
def test_edge_case_rows_and_labels_yield_valid_probabilities(spark, marks):
    docs = documents(spark, make_edge_case_rows())
    scores = SMALL_CLASSIFIER.fit(docs, labels(spark, marks)).score(docs).collect()
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({score for doc_id, score in scores if doc_id in (1, 2, 3)}) == 1


def test_scores_default_to_half_without_valid_labels(spark):
    docs = documents(spark, make_edge_case_rows())
    model = SMALL_CLASSIFIER.fit(
        docs, labels(spark, [(5, 0), (5, 1), (4, 7), (None, 1), (99, 1)])
    )
    assert {score for _, score in model.score(docs).collect()} == {0.5}


def test_predicts_held_out_labels_without_leakage(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    scores = queries.quality_scores(spark, data_dir).collect()
    held_out = {row.doc_id: row.predicted for row in scores if row.held_out}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scores
    )
    label_rows = read_rows(data_dir, "labels")
    for quality in (0, 1):
        ids = {
            row["doc_id"] for row in label_rows if row["quality"] == quality
        } & held_out.keys()
        assert np.mean([held_out[doc_id] == quality for doc_id in ids]) >= 0.9

    doc_rows = [
        {"doc_id": d["doc_id"], "text": d["text"]}
        for d in read_rows(data_dir, "documents")
    ]
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in label_rows
    ]
    flipped_dir = write_corpus(
        tmp_path, {"documents": doc_rows, "labels": flipped_labels}
    )
    assert_rows(queries.quality_scores(spark, flipped_dir), scores)
