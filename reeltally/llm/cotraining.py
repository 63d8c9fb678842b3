"""Document classification using co-training (Blum and Mitchell, 1998) on content and page-metadata feature views."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.batches import with_batch_columns, with_row_columns
from reeltally.llm.documents import materialize_and_free_shuffle, sanitised_text
from reeltally.llm.views import (
    ViewClassifier,
    calibrate,
    extract_content_features,
    extract_metadata_features,
    sigmoid,
)

log = logging.getLogger(__name__)

VIEWS = ("content", "metadata")


@dataclass(frozen=True)
class TrainingConfig:
    """Co-training settings. The sample limits also bound the data collected to the driver.

    Up to `max_labelled` labelled documents are sampled by id hash, and one in every `calibration_step` is held out
    for calibration. In each of the `rounds`, each view scores the remaining documents and generates about
    `pseudo_labels` pseudo-labels for the other view. These are sampled from the predictions that meet the
    `confidence` threshold, in proportion to the class priors.
    """

    max_labelled: int = 20_000
    calibration_step: int = 4
    rounds: int = 2
    pseudo_labels: int = 2_000
    confidence: float = 0.95


@dataclass(frozen=True)
class CoTrainedModel:
    """Calibrated classifiers by view, and the weights and intercept that combine their log-odds."""

    classifiers: dict[str, ViewClassifier]
    blend: np.ndarray


def classify_documents(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata_columns: Sequence[str] = ("source", "lang", "n_chars"),
    plan: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train a binary classifier for each of the 0/1 `targets` columns in `labels`, and score all documents.

    `labels` only needs to cover a subset of the `doc_id`s. Returns one row per input row with `doc_id` and, for each
    target, the positive-class probability from the text (`<target>_by_content`), from `metadata_columns` and layout
    (`<target>_by_metadata`) and from both (`<target>_score`). Labelled documents are scored like any other.

    Null text is treated as empty, and null metadata as a separate category. Null labels and labels with a null or
    unknown id are ignored. Multiple labels for an id are resolved by majority vote, and ties are left unlabelled.
    With no labels, all scores are 0.5. Duplicate rows get the same scores, other columns are ignored, and empty input
    produces empty output.
    """
    features = build_feature_views(docs, metadata_columns)
    models = [
        co_train(features, labels.select("doc_id", target), plan) for target in targets
    ]

    def score_batch(views: pa.StructArray) -> list[np.ndarray]:
        columns = []
        for model in models:
            log_odds = _predict_log_odds(model.classifiers, views)
            columns += [*log_odds.T, log_odds @ model.blend[:-1] + model.blend[-1]]
        return [sigmoid(column) for column in columns]

    names = [
        f"{target}_{suffix}"
        for target in targets
        for suffix in (*(f"by_{view}" for view in VIEWS), "score")
    ]
    scored = with_batch_columns(
        features,
        struct(*VIEWS),
        score_batch,
        ", ".join(f"{name} double" for name in names),
    )
    return scored.select("doc_id", *names)


def build_feature_views(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Extract and materialize the feature `VIEWS` of every row, along with its `doc_id`."""

    def extract_views(page: dict) -> tuple[bytes, bytes]:
        text = page.pop("text")
        return extract_content_features(text), extract_metadata_features(text, page)

    pages = docs.select(
        col("doc_id").cast("long"),
        struct(sanitised_text().alias("text"), *metadata_columns).alias("page"),
    )
    views = with_row_columns(
        pages, col("page"), extract_views, "content binary, metadata binary"
    )
    return materialize_and_free_shuffle(views.drop("page"), "views")


def co_train(
    features: DataFrame, labels: DataFrame, plan: TrainingConfig
) -> CoTrainedModel:
    """Train one classifier per view, augmenting each training set with pseudo-labels from the other view.

    `features` is the output of `build_feature_views`. `labels` has an id column followed by a 0/1 label column.
    """
    sampled_labels = broadcast(_sample_labels(features, labels, plan.max_labelled))
    sample = _collect_sample(
        features.join(sampled_labels, "doc_id"), plan.max_labelled, seed=0
    )
    y_true = sample.field("label").to_numpy(zero_copy_only=False).astype(bool)
    is_holdout = np.arange(len(sample)) % plan.calibration_step == 0
    holdout = sample.filter(is_holdout)
    y_holdout = y_true[is_holdout]
    training_sets = {
        view: [(sample.field(view).filter(~is_holdout), y_true[~is_holdout])]
        for view in VIEWS
    }

    def train_view(view: str) -> ViewClassifier:
        feature_batches, label_batches = zip(*training_sets[view])
        classifier = ViewClassifier.fit(
            pa.concat_arrays(feature_batches), np.concatenate(label_batches)
        )
        return classifier.calibrated(holdout.field(view), y_holdout)

    classifiers = {view: train_view(view) for view in VIEWS}
    unlabelled = features.join(sampled_labels, "doc_id", "anti")
    for round_number in range(1, plan.rounds + 1):
        pseudo_labelled = _generate_pseudo_labels(
            unlabelled,
            classifiers,
            (y_true.sum() + 1) / (len(y_true) + 2),
            plan,
            round_number,
        )
        for teacher, student in zip(VIEWS, reversed(VIEWS)):
            examples = pseudo_labelled.filter(
                pseudo_labelled.field(f"{teacher}_says").is_valid()
            )
            y_pseudo = (
                examples.field(f"{teacher}_says")
                .to_numpy(zero_copy_only=False)
                .astype(bool)
            )
            if len(y_pseudo):
                training_sets[student].append((examples.field(student), y_pseudo))
                classifiers[student] = train_view(student)

    pseudo_label_counts = {
        view: sum(len(y_pseudo) for _, y_pseudo in training_sets[view][1:])
        for view in VIEWS
    }
    log.info(
        "Co-trained on %d labelled documents; pseudo-labels received: %s",
        len(y_true),
        pseudo_label_counts,
    )
    return CoTrainedModel(
        classifiers, calibrate(_predict_log_odds(classifiers, holdout), y_holdout)
    )


def _sample_labels(features: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` majority-vote labels, few enough to join to the features without shuffling them."""
    majority_vote = nullif(avg(col("label").cast("int")), lit(0.5)) > 0.5
    resolved_labels = (
        labels.toDF("doc_id", "label")
        .groupBy("doc_id")
        .agg(majority_vote.alias("label"))
        .dropna()
    )
    valid_labels = materialize_and_free_shuffle(
        resolved_labels.join(features.select("doc_id").distinct(), "doc_id", "semi"),
        "labels",
    )
    sampled_labels = valid_labels.filter(
        _sampling_key(seed=0) < 1.1 * limit / max(valid_labels.count(), 1)
    )
    return materialize_and_free_shuffle(
        sampled_labels.orderBy(_sampling_key(seed=0)).limit(limit), "drawn-labels"
    )


def _generate_pseudo_labels(
    unlabelled: DataFrame,
    classifiers: dict[str, ViewClassifier],
    prior: float,
    plan: TrainingConfig,
    seed: int,
) -> pa.StructArray:
    """Return a sample of documents with each view's pseudo-label, or null, in `<view>_says`.

    A prediction must meet the confidence threshold both with and without the prior, so an uninformative view abstains.
    """
    threshold, prior_log_odds = (
        math.log(p / (1 - p)) for p in (plan.confidence, prior)
    )

    def predict_labels(views: pa.StructArray) -> list[pa.Array]:
        log_odds = _predict_log_odds(classifiers, views)
        positive = log_odds >= threshold + max(prior_log_odds, 0)
        negative = log_odds <= min(prior_log_odds, 0) - threshold
        abstain = (
            ~(positive | negative)
            | (positive.any(axis=1) & negative.any(axis=1))[:, None]
        )
        return [
            pa.array(positive[:, view_index], mask=abstain[:, view_index])
            for view_index in range(len(VIEWS))
        ]

    label_columns = [f"{view}_says" for view in VIEWS]
    schema = ", ".join(f"{column} boolean" for column in label_columns)
    predictions = with_batch_columns(unlabelled, struct(*VIEWS), predict_labels, schema)
    strata = [(column, label) for column in label_columns for label in (True, False)]
    counts = predictions.agg(
        *(count_if(col(column) == label) for column, label in strata)
    ).first()
    fractions = {
        (column, label): (
            float(plan.pseudo_labels * (prior if label else 1 - prior) / count)
            if count
            else 0.0
        )
        for (column, label), count in zip(strata, counts)
    }

    predictions = with_batch_columns(
        unlabelled.filter(_sampling_key(seed) < max(fractions.values())),
        struct(*VIEWS),
        predict_labels,
        schema,
    )
    for column in label_columns:
        fraction = when(col(column), fractions[column, True]).otherwise(
            fractions[column, False]
        )
        predictions = predictions.withColumn(
            column, when(_sampling_key(seed) < fraction, col(column))
        )
    return _collect_sample(
        predictions.filter(coalesce(*label_columns).isNotNull()),
        len(VIEWS) * plan.pseudo_labels,
        seed,
    )


def _predict_log_odds(
    classifiers: dict[str, ViewClassifier], views: pa.StructArray
) -> np.ndarray:
    return np.column_stack(
        [classifiers[view].log_odds(views.field(view)) for view in VIEWS]
    )


def _sampling_key(seed: int) -> Column:
    """Hash `doc_id` and `seed` to a value in [0, 1), so sampling is deterministic regardless of partitioning."""
    return pmod(xxhash64("doc_id", lit(seed)), lit(1 << 53)) / (1 << 53)


def _collect_sample(df: DataFrame, limit: int, seed: int) -> pa.StructArray:
    sample = (
        df.distinct()
        .orderBy(_sampling_key(seed), *VIEWS)
        .limit(limit)
        .select(struct("*").alias("row"))
    )
    return sample.toArrow()["row"].combine_chunks()
