"""Predict the cancellation risk of new bookings, so that hosts can send reminders or overbook."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least, lit, log1p

from bookyield.functions.text import normalize_tag
from bookyield.models.scored import ModelResult, report_metrics
from bookyield.operators.reuse import materialize, compute_aggregates
from bookyield.reports.bookings import lead_time_bucket, lead_time_hours

# Required booking columns. Status fields are excluded to avoid target leakage.
BOOKING_COLUMNS = (
    "start_at",
    "event_name",
    "utm_medium",
    "old_invitee_uri",
    "answers_given",
    "left_phone",
    "canceled",
)

_NUM_HASHED_FEATURES = 1 << 12
_REG_PARAM = 0.001
# Lead time adds no signal beyond two months, and outliers such as a mistyped year must not dominate the fit.
_MAX_LEAD_HOURS = 60 * 24


def _build_features() -> dict[str, Column]:
    clipped_lead_hours = least(
        greatest(lead_time_hours(), lit(0.0)), lit(_MAX_LEAD_HOURS)
    )
    return {
        "channel": col("marketing_channel"),
        "meeting": normalize_tag(col("event_name")),
        "medium": normalize_tag(col("utm_medium")),
        "lead_band": lead_time_bucket(),
        "log_lead": F.round(log1p(clipped_lead_hours), 1),
        "is_rebooking": col("old_invitee_uri").isNotNull(),
        "answers_given": col("answers_given").cast("string"),
        "left_phone": col("left_phone"),
    }


def _fit(train_data: DataFrame, feature_cols: list[str]) -> PipelineModel:
    """Fit on distinct rows weighted by count. Feature cardinality is low, so this keeps optimiser iterations cheap."""
    weighted_examples = materialize(train_data.groupBy("label", *feature_cols).count())
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    regression = LogisticRegression(weightCol="count", regParam=_REG_PARAM, tol=1e-4)
    return Pipeline(stages=[hasher, regression]).fit(weighted_examples)


def predict_cancellation_risk(dated_bookings: DataFrame, cutoff: date) -> ModelResult:
    """Fit a logistic regression to the bookings before `cutoff` and score those on or after it.

    Feature hashing handles unseen categories without a vocabulary and keeps the model size fixed. If the training
    set does not contain both classes, every prediction falls back to its Laplace-smoothed cancellation rate.
    """
    features = _build_features()
    is_train = col("earlier")
    is_canceled = col("canceled")
    examples = materialize(
        dated_bookings.select(
            "invitee_uri",
            "canceled",
            is_canceled.cast("double").alias("label"),
            (col("day") < cutoff).alias("earlier"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    counts = compute_aggregates(
        examples,
        learned=count_if(is_train),
        learned_canceled=count_if(is_train & is_canceled),
        tested=count_if(~is_train),
        tested_canceled=count_if(~is_train & is_canceled),
    )
    test_data = examples.filter(~is_train)
    if 0 < counts["learned_canceled"] < counts["learned"]:
        test_data = _fit(examples.filter(is_train), list(features)).transform(test_data)
        cancel_probability = vector_to_array(col("probability"))[1]
    else:
        cancel_probability = lit(
            (counts["learned_canceled"] + 1) / (counts["learned"] + 2)
        )
    scored = test_data.withColumn("cancel_probability", cancel_probability)

    auc = None
    if 0 < counts["tested_canceled"] < counts["tested"]:
        auc = BinaryClassificationEvaluator(
            rawPredictionCol="cancel_probability"
        ).evaluate(scored)
    predictions = scored.select("invitee_uri", "canceled", "cancel_probability")
    return report_metrics("cancellation model", predictions, area_under_roc=auc)
