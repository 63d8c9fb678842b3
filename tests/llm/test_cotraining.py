import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from reeltally.llm.cotraining import (
    TrainingConfig,
    classify_documents,
    co_train,
    build_feature_views,
)
from reeltally.llm.documents import TABLES, read_table
from reeltally.llm.views import calibrate, sigmoid
from tests.llm.corpus import create_documents_df
from tests.support import create_df, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, quality int"


def test_holdout_predictions_are_accurate_and_calibrated(session, small_dir):
    docs_df = read_table(session, small_dir, "documents")
    labels_df = read_table(session, small_dir, "labels")
    is_holdout = col("doc_id") % 3 == 0
    scores = classify_documents(docs_df, labels_df.where(~is_holdout)).toPandas()
    holdout = scores.merge(labels_df.where(is_holdout).toPandas())
    assert (
        len(scores) == docs_df.count()
        and scores.drop(columns="doc_id").stack().between(0, 1).all()
    )
    assert (
        ((holdout.quality_score >= 0.5) == holdout.quality).mean()
        >= 0.93
        > holdout.quality.mean()
    )
    assert holdout.quality_score.mean() == pytest.approx(
        holdout.quality.mean(), abs=0.05
    )


def test_cotraining_generalizes_both_views_beyond_labeled_data(session):
    """Labels cover one topic on one pair of sites. Unlabeled pages differ in topic, site or both."""
    rng = random.Random(1)
    topic_site_pairs = [
        ("old", "known"),
        ("new", "known"),
        ("old", "fresh"),
        ("new", "fresh"),
    ]
    pages = []
    for doc_id in range(1_600):
        (topic, site), label = topic_site_pairs[doc_id // 400], doc_id % 2
        text = " ".join(
            f"{topic}{'xy'[label]}{rng.choice('abcdefghijkl')}" for _ in range(20)
        )
        pages.append((doc_id, text, "en", f"{site}-{label}", len(text)))
    labels_df = create_df(
        session, [(doc_id, doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )
    views_df = build_feature_views(
        create_df(session, pages, TABLES["documents"]), ["source"]
    )
    out_of_domain_batch = (
        views_df.where("doc_id >= 1200").toArrow().combine_chunks().to_batches()[0]
    )

    def compute_view_accuracies(rounds: int) -> list[float]:
        model = co_train(views_df, labels_df, TrainingConfig(rounds=rounds))
        y_true = out_of_domain_batch["doc_id"].to_numpy() % 2
        return [
            ((classifier.log_odds(out_of_domain_batch[view]) > 0) == y_true).mean()
            for view, classifier in model.classifiers.items()
        ]

    assert max(compute_view_accuracies(rounds=0)) < 0.65
    assert min(compute_view_accuracies(rounds=2)) > 0.95


def test_ignores_null_unmatched_and_tied_labels(session):
    labels_df = create_df(
        session, [(0, None), (None, 1), (99, 1), (1, 0), (1, 1)], LABELS_SCHEMA
    )
    scores_df = classify_documents(
        create_documents_df(session, ["some", "other", None]),
        labels_df,
        plan=TrainingConfig(rounds=1),
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, 0.5, 0.5, 0.5) for doc_id in range(3)
    ]


def test_calibration_recovers_true_odds_and_stays_finite_on_separable_scores():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    outcomes = rng.random(len(scores)) < sigmoid(2 * scores - 1)
    assert calibrate(scores[:, None], outcomes) == pytest.approx([2, -1], abs=0.1)
    slope, intercept = calibrate(50 * scores[:, None], scores > 1)
    assert ((50 * scores * slope + intercept > 0) == (scores > 1)).mean() > 0.99
