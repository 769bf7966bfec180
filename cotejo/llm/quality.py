"""Document quality scoring with co-training (Blum and Mitchell, 1998).

One logistic classifier uses content features and another uses metadata features. In each round,
both score all unlabelled documents, and each one's high-confidence predictions become pseudo-labels
for the other. Both are then calibrated on out-of-fold predictions and blended.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    arrow_udf,
    col,
    greatest,
    posexplode,
    when,
    xxhash64,
)

from cotejo.llm.arrays import sigmoid
from cotejo.llm.corpus import text_or_empty
from cotejo.llm.labels import get_majority_labels, sample_per_class
from cotejo.llm.quality_views import VIEWS, build_design_matrices, views
from cotejo.operators.joins import skew_join
from cotejo.sinks.scratch import materialize

_L2_PENALTY = 0.02
_N_FOLDS = 4
_SCORES_SCHEMA = "struct<content_score double, metadata_score double, score double>"


class _Examples(NamedTuple):
    inputs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray

    def where(self, mask: np.ndarray) -> "_Examples":
        return _Examples(*(values[mask] for values in self))


def _fit_logistic_regression(datasets: Sequence[_Examples]) -> np.ndarray:
    """Fit L2-regularized logistic regression by Newton's method with backtracking line search."""
    inputs, targets, weights = map(np.concatenate, zip(*datasets))

    def compute_loss(candidate: np.ndarray) -> float:
        logits = inputs @ candidate
        penalty = _L2_PENALTY * candidate @ candidate / 2
        return weights @ (np.logaddexp(0, logits) - targets * logits) + penalty

    coefficients = np.zeros(inputs.shape[1])
    while True:
        probs = sigmoid(inputs @ coefficients)
        gradient = inputs.T @ (weights * (probs - targets)) + _L2_PENALTY * coefficients
        hessian = (inputs.T * (weights * probs * (1 - probs))) @ inputs
        step = np.linalg.solve(
            hessian + _L2_PENALTY * np.eye(len(coefficients)), gradient
        )
        if not gradient @ step > 1e-3:
            return coefficients
        current_loss = compute_loss(coefficients)
        while compute_loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step


@dataclass(frozen=True)
class QualityModel:
    """Per-view logistic coefficients and blend weights. An untrained model always scores 0.5."""

    coefficients: Sequence[np.ndarray] = ()
    blend: Sequence[float] = (0.5, 0.5)

    def scores(self, features: Column) -> Column:
        """Score a ``views`` column: per-view probabilities of good quality and a blended ``score``."""

        @arrow_udf(_SCORES_SCHEMA)
        def predict_quality(rows: pa.Array) -> pa.Array:
            probs = np.full((len(VIEWS), len(rows)), 0.5)
            for view, (inputs, coefficients) in enumerate(
                zip(build_design_matrices(rows), self.coefficients)
            ):
                probs[view] = sigmoid(inputs @ coefficients)
            names = [*(f"{view}_score" for view in VIEWS), "score"]
            return pa.StructArray.from_arrays(
                [*probs, np.dot(self.blend, probs)], names
            )

        return predict_quality(features)


def _build_view_examples(sample: pa.Table, total_weight: float) -> list[_Examples]:
    """Build each view's training examples, with weights scaled to sum to ``total_weight``."""
    weights = sample["weight"].to_numpy()
    labels = sample["label"].to_numpy()
    return [
        _Examples(inputs, labels, weights * total_weight / weights.sum())
        for inputs in build_design_matrices(sample["views"].combine_chunks())
    ]


def _select_confident_rows(
    unlabelled_df: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    """Pseudo-label rows where a ``teacher`` view is confident, unless the other confidently disagrees."""
    view_scores = array(*(f"scores.{view}_score" for view in VIEWS))
    has_conflict = (array_max(view_scores) >= confidence) & (
        1 - array_min(view_scores) >= confidence
    )
    predictions = posexplode(when(~has_conflict, view_scores)).alias(
        "teacher", "chance"
    )
    return (
        unlabelled_df.withColumn("scores", model.scores(col("views")))
        .select("digest", "views", predictions)
        .where(greatest("chance", 1 - col("chance")) >= confidence)
        .selectExpr("digest", "views", "teacher", "int(chance >= 0.5) AS label")
    )


def _fit_calibrated(
    labelled: _Examples, taught: list[_Examples]
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one view and return its calibrated coefficients and out-of-fold probabilities.

    Calibration uses only temperature scaling, fitted to Platt's smoothed targets. An intercept
    would move the decision boundary back between the labelled rows, cancelling the effect of the
    other view's pseudo-labels (``taught``).
    """
    folds = np.arange(len(labelled.targets)) % _N_FOLDS
    logits = np.empty(len(folds))
    for fold in range(_N_FOLDS):
        coefficients = _fit_logistic_regression(
            [labelled.where(folds != fold), *taught]
        )
        logits[folds == fold] = labelled.inputs[folds == fold] @ coefficients
    n_negative, n_positive = np.bincount(labelled.targets)
    soft_targets = np.where(
        labelled.targets, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    (scale,) = _fit_logistic_regression(
        [_Examples(logits[:, None], soft_targets, labelled.weights)]
    ).clip(0)
    return scale * _fit_logistic_regression([labelled, *taught]), sigmoid(
        scale * logits
    )


def _has_words() -> Column:
    return text_or_empty().rlike(r"\S")


def extract_quality_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize each row's ``views`` and ``label`` so that co-training scans the texts only once."""
    features_df = docs.select(
        "doc_id",
        xxhash64("text", "lang", "source", "n_chars").alias("digest"),
        _has_words().alias("has_words"),
        views().alias("views"),
    )
    return materialize(
        skew_join(
            features_df, get_majority_labels(labels, "quality"), ["doc_id"], "left"
        )
    )


def co_train(
    features_df: DataFrame,
    *,
    exchanges: int = 3,
    confidence: float = 0.95,
    rows_per_class: int = 10_000,
    pseudo_labels_per_class: int = 1000,
    seed: int = 0,
) -> QualityModel:
    """Co-train both classifiers on the output of ``extract_quality_features``.

    Training samples about ``rows_per_class`` labelled rows per class, and at most twice that in
    total. Each of the ``exchanges`` rounds likewise samples ``pseudo_labels_per_class`` from all
    rows that a view classifies with a probability of at least ``confidence``. The total weight of
    the pseudo-labels never exceeds that of the true labels. Duplicate rows are sampled once. If
    either class has fewer than two examples, the model is left untrained and scores every row 0.5.
    """
    labelled_df = features_df.where("label IS NOT NULL").select(
        "digest", "views", "label"
    )
    sort_keys = [("label", "ascending"), ("digest", "ascending")]
    sample = (
        sample_per_class(labelled_df, ["label"], "digest", rows_per_class, seed)
        .toArrow()
        .sort_by(sort_keys)
    )
    if np.bincount(sample["label"].to_numpy(), minlength=2).min() < 2:
        return QualityModel()
    labelled = _build_view_examples(sample, len(sample))
    pseudo_labelled = [[] for _ in VIEWS]
    for iteration in range(1, exchanges + 1):
        model = QualityModel(
            [
                _fit_logistic_regression([gold, *pseudo])
                for gold, pseudo in zip(labelled, pseudo_labelled)
            ]
        )
        confident_df = _select_confident_rows(
            features_df.where("label IS NULL"), model, confidence
        )
        pseudo_sample = sample_per_class(
            confident_df,
            ["teacher", "label"],
            "digest",
            pseudo_labels_per_class,
            seed + iteration,
        ).toArrow()
        for student, pseudo in enumerate(pseudo_labelled):
            if len(
                student_sample := pseudo_sample.filter(
                    pseudo_sample["teacher"].to_numpy() != student
                )
            ):
                weight = min(len(student_sample), len(sample) / exchanges)
                pseudo.append(
                    _build_view_examples(student_sample.sort_by(sort_keys), weight)[
                        student
                    ]
                )

    coefficients, oof_probs = zip(*map(_fit_calibrated, labelled, pseudo_labelled))
    _, targets, weights = labelled[0]
    blends = [(alpha, 1 - alpha) for alpha in np.linspace(0.05, 0.95, 19)]
    best_blend = min(
        blends, key=lambda blend: weights @ (np.dot(blend, oof_probs) - targets) ** 2
    )
    return QualityModel(coefficients, best_blend)


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Return ``content_score``, ``metadata_score``, blended ``score`` and ``keep`` per document.

    ``docs`` has ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` has
    ``doc_id`` and ``quality`` (1 for good). ``keep`` requires a score of at least ``threshold``.

    Texts are not truncated. A null, empty or blank text is scored but never kept. Label rows with a
    null id or label are ignored, multiple labels for an id are resolved by majority vote, and every
    score is 0.5 if either class is missing. Duplicate rows get the same score, other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    features_df = extract_quality_features(docs, labels)
    scored_df = features_df.withColumn(
        "scores", co_train(features_df).scores(col("views"))
    )
    keep = col("has_words") & (col("scores.score") >= threshold)
    return scored_df.select("doc_id", "scores.*", keep.alias("keep"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that ``score_quality`` marks as ``keep``, preserving all columns.

    Features are computed a second time to avoid shuffling the texts.
    """
    model = co_train(extract_quality_features(docs, labels))
    return docs.where(_has_words() & (model.scores(views())["score"] >= threshold))
