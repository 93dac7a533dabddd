"""Naive Bayes over tag sets for imputing OS codes and finding look-alike audiences.

The model is a table with one row per tag. It is trained in a single aggregation and applied with a join, so it scales
to any number of devices and tags.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    element_at,
    exp,
    explode_outer,
    lit,
    lower,
    try_divide,
    when,
)

from tagtable.functions.columns import is_true, coalesce_zero
from tagtable.functions.ids import is_held_out
from tagtable.functions.tags import explode_with_header, has_tag
from tagtable.operators.ordering import OrderedGroups
from tagtable.operators.skew import join_dimension
from tagtable.operators.validation import first_matching_label
from tagtable.scratch import materialize

log = logging.getLogger(__name__)

# Smoothing pseudo-count per tag. Shrinks rare tags towards the overall class distribution, so they carry little weight.
PRIOR_HOLDERS = 20

# Weights are fixed-point integers. Integer sums are order-independent, so identical tag sets get identical scores.
_WEIGHT_SCALE = 10**6


@dataclass(frozen=True)
class Predictions:
    """Model predictions and an evaluation metric on held-out devices (None if there are too few to compute it)."""

    rows: DataFrame
    quality: float | None


def compute_class_log_scores(
    examples: DataFrame, n_classes: int, is_ignored: Column | None = None
) -> DataFrame:
    """Replace ``tag`` and ``target`` with ``evidence``, an array of unnormalized class log-probabilities.

    Examples must be unique on ``did``. ``target`` is a zero-based class index, or null for rows excluded from training.
    A ``tag`` matching ``is_ignored`` gets no weight and does not affect the weights of other tags.
    """
    classes = range(n_classes)
    training_tags = examples.where(col("target").isNotNull()).select(
        "target", explode_with_header("tag").alias("tag")
    )
    if is_ignored is not None:
        training_tags = training_tags.where(~is_true(is_ignored))
    class_count_exprs = (count_if(col("target") == k).alias(f"n_{k}") for k in classes)
    counts = materialize(training_tags.groupBy("tag").agg(*class_count_exprs))
    is_header = col("tag").isNull()

    def smoothed_totals(condition: Column) -> Column:
        return array(
            *(coalesce_zero(F.sum(when(condition, col(f"n_{k}")))) + 1 for k in classes)
        )

    n_devices, n_occurrences = counts.agg(
        smoothed_totals(is_header), smoothed_totals(~is_header)
    ).collect()[0]
    tag_frequency = sum(col(f"n_{k}") for k in classes)

    def weight_expr(k: int) -> Column:
        prior_share = n_occurrences[k] / sum(n_occurrences)
        smoothed_share = (col(f"n_{k}") + PRIOR_HOLDERS * prior_share) / (
            tag_frequency + PRIOR_HOLDERS
        )
        return (
            (F.log(smoothed_share / prior_share) * _WEIGHT_SCALE)
            .cast("bigint")
            .alias(f"weight_{k}")
        )

    weights = counts.where(~is_header).select("tag", *map(weight_expr, classes))
    passthrough_cols = [
        name for name in examples.columns if name not in ("tag", "target")
    ]
    features = examples.select(*passthrough_cols, explode_outer("tag").alias("tag"))
    log_scores = [
        coalesce_zero(F.sum(f"weight_{k}")) / _WEIGHT_SCALE + math.log(n_devices[k])
        for k in classes
    ]
    weighted_features = join_dimension(
        features, weights, ["tag"], "left", identity=["did"]
    )
    return weighted_features.groupBy(passthrough_cols).agg(
        array(*log_scores).alias("evidence")
    )


def predict_os(devices: DataFrame, codes: Sequence[int] = (0, 1, 2)) -> Predictions:
    """Predict one of ``codes`` as ``predicted_os`` for each tagged device. ``quality`` is the test accuracy."""
    valid_codes = lit(list(codes))
    split = _assign_split(col("os").isin(*codes))
    target = when(split == "train", array_position(valid_codes, col("os")) - 1)
    examples = devices.where(col("tag").isNotNull()).select(
        "did", "os", split.alias("fold"), "tag", target.alias("target")
    )
    argmax_position = array_position("evidence", array_max("evidence")).cast("int")
    predictions = materialize(
        compute_class_log_scores(examples, len(codes)).select(
            "did",
            "os",
            "fold",
            element_at(valid_codes, argmax_position).alias("predicted_os"),
        )
    )
    is_correct = (col("predicted_os") == col("os")).cast("double")
    accuracy = (
        predictions.where(col("fold") == "test").agg(avg(is_correct)).collect()[0][0]
    )
    log.info("accuracy of predicted OS codes on test devices: %s", accuracy)
    return Predictions(predictions, accuracy)


def lookalike_audience(
    devices: DataFrame,
    positive_tags: Sequence[str] = ("spend:high",),
    negative_tags: Sequence[str] = ("spend:low", "spend:mid"),
    leakage_substring: str = "spend:",
) -> Predictions:
    """Score each tagged device from 0 (resembles devices with ``negative_tags``) to 1 (``positive_tags``).

    Tags containing ``leakage_substring`` (case-insensitive) are excluded to prevent label leakage. ``quality`` is the
    ROC AUC on the test split.
    """
    label = when(has_tag(*positive_tags), True).when(has_tag(*negative_tags), False)
    split = _assign_split(label.isNotNull())
    target = when(split == "train", label.cast("int"))
    examples = devices.where(col("tag").isNotNull()).select(
        "did", label.alias("label"), split.alias("fold"), "tag", target.alias("target")
    )
    log_scores = compute_class_log_scores(
        examples, 2, is_ignored=lower("tag").contains(leakage_substring.lower())
    )
    score = 1 / (1 + exp(col("evidence")[0] - col("evidence")[1]))
    predictions = materialize(
        log_scores.select("did", "label", "fold", score.alias("score"))
    )
    auc = area_under_roc(predictions.where(col("fold") == "test"))
    log.info("area under the ROC curve of look-alike scores on test devices: %s", auc)
    return Predictions(predictions, auc)


def area_under_roc(predictions: DataFrame) -> float | None:
    """Compute the exact ROC AUC from the boolean ``label`` and numeric ``score`` columns. Ties count as half."""
    positives = col("positives")
    negatives = col("negatives")
    per_score = predictions.groupBy(lit(0).alias("curve"), "score").agg(
        count_if("label").alias("positives"),
        count_if(~col("label")).cast("double").alias("negatives"),
    )
    ranked = (
        OrderedGroups.of_any_size(per_score, ["curve"], ["score"])
        .running_sum("so_far", negatives)
        .rows
    )
    u_statistic = F.sum(positives * (col("so_far") - negatives / 2))
    return ranked.agg(
        try_divide(u_statistic, F.sum(positives) * F.sum(negatives))
    ).collect()[0][0]


def _assign_split(is_labelled: Column) -> Column:
    return first_matching_label(
        test=is_labelled & is_held_out("did"), train=is_labelled, unlabelled=lit(True)
    )
