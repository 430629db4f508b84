"""Segment invitees by booking frequency, cancellation rate and recency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    stddev_pop,
    when,
)

from bookyield.operators.reuse import materialize, compute_aggregates

_PROFILE_COLUMNS = ["bookings", "canceled_share", "idle_days"]


def segment_people(
    dated_bookings: DataFrame,
    as_of_date: date,
    num_segments: int = 4,
    num_runs: int = 3,
) -> DataFrame:
    """Return the booking profile and k-means `segment` of each `person`.

    There are far fewer distinct profiles than invitees, so k-means is fitted on profiles weighted by invitee count.
    It can converge to a poor local optimum, so the lowest-cost model from `num_runs` seeds is used.
    """
    features = {
        "frequency": log("bookings"),
        "canceling": col("canceled_share"),
        "recency": col("idle_days"),
    }
    invitees = materialize(
        dated_bookings.filter(col("person").isNotNull())
        .groupBy(col("person").alias("email"))
        .agg(
            count("*").alias("bookings"),
            avg(col("canceled").cast("int")).alias("canceled_share"),
            datediff(lit(as_of_date), F.max("day")).alias("idle_days"),
        )
    )
    stddevs = compute_aggregates(
        invitees,
        **{
            name: when(F.min(feature) < F.max(feature), stddev_pop(feature))
            for name, feature in features.items()
        },
    )
    scaled_features = [
        feature / stddevs[name] for name, feature in features.items() if stddevs[name]
    ]
    if not scaled_features:
        return invitees.withColumn("segment", lit(0))

    feature_vector = array_to_vector(array(*scaled_features))
    profiles = materialize(
        invitees.groupBy(*_PROFILE_COLUMNS)
        .count()
        .withColumn("features", feature_vector)
    )
    kmeans = KMeans(
        k=num_segments, weightCol="count", predictionCol="segment", tol=0.01
    )
    models = (kmeans.setSeed(seed).fit(profiles) for seed in range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(invitees.withColumn("features", feature_vector)).drop(
        "features"
    )
