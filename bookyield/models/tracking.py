"""Predict the marketing channel of bookings on unmapped pages from their tracking tags."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    get,
    lit,
    log,
    log1p,
    map_entries,
    map_from_entries,
    map_zip_with,
    max_by,
    posexplode,
    struct,
    transform,
)

from bookyield.functions.text import normalized, normalize_tag
from bookyield.models.scored import ModelResult, report_metrics
from bookyield.operators.keys import skew_safe_join, lookup_small
from bookyield.operators.reuse import materialize, compute_aggregates
from bookyield.sources.bookings import dated_bookings
from bookyield.sources.webhooks import TRACKING_TAGS, with_channel

# Additive smoothing: pseudocounts per tag value, split across channels by their priors, so rare tags carry less weight.
_PRIOR_PSEUDOCOUNT = 2


def _with_scores(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add `_scores`, mapping each channel seen with any of the row's tags to its log prior plus the tag weights.

    Tags are joined one array position at a time and accumulated within the row. Exploding by tag and channel would
    multiply the data each task must group and sort, after Spark has sized the task from its compressed input.
    """

    def add_evidence(_: Column, score: Column, evidence: Column) -> Column:
        return coalesce(score, evidence["prior"]) + coalesce(
            evidence["weight"], lit(0.0)
        )

    distinct_tags = rows.select(posexplode("tags").alias("place", "_tag")).distinct()
    matched_tags = materialize(skew_safe_join(distinct_tags, model, ["_tag"]))
    updated_scores = coalesce(
        map_zip_with("_scores", "_evidence", add_evidence), "_scores"
    )
    scored = rows.withColumn("_scores", create_map().cast("map<string,double>"))
    for position in range(
        compute_aggregates(matched_tags, places=F.max("place") + 1)["places"] or 0
    ):
        tag_evidence = matched_tags.filter(col("place") == position).drop("place")
        joined = lookup_small(
            scored.withColumn("_tag", get("tags", position)),
            tag_evidence,
            ["_tag"],
            how="left",
        )
        scored = joined.withColumn("_scores", updated_scores).drop("_tag", "_evidence")
    return scored


def classify(training_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Add `predicted_channel` to `rows` using naive Bayes trained on the `tags` of `training_df`.

    The model is a table with one row per tag value and is applied by joins, so it scales to any tag cardinality.
    Rows with only unseen tags get the most frequent channel, or null if the training set is empty.
    """
    channel = col("known_channel")
    count = col("count")
    channel_counts = materialize(training_df.groupBy(channel).count())
    stats = compute_aggregates(
        channel_counts,
        bookings=F.sum(count),
        commonest=max_by(channel, struct(count, channel)),
    )
    priors = channel_counts.select(
        channel, (count / lit(stats["bookings"])).alias("share")
    )
    tag_counts = (
        training_df.select(channel, explode("tags").alias("_tag"))
        .groupBy(channel, "_tag")
        .count()
    )
    weight = log1p(count / (_PRIOR_PSEUDOCOUNT * col("share")))
    evidence = struct(
        channel, struct(log("share").alias("prior"), weight.alias("weight"))
    )
    by_tag = lookup_small(tag_counts, priors, ["known_channel"]).groupBy("_tag")
    model = by_tag.agg(map_from_entries(collect_list(evidence)).alias("_evidence"))

    def to_sort_key(entry: Column) -> Column:
        return struct(
            F.round(entry["value"], 9).alias("score"), entry["key"].alias("channel")
        )

    best_channel = array_max(transform(map_entries("_scores"), to_sort_key))["channel"]
    predicted = coalesce(best_channel, lit(stats["commonest"]))
    return (
        _with_scores(rows, model)
        .withColumn("predicted_channel", predicted)
        .drop("_scores")
    )


def predict_channel_from_tags(
    raw_webhooks: DataFrame, channel_map: DataFrame, cutoff: date
) -> ModelResult:
    """Train on tagged bookings on mapped pages before `cutoff`, then classify all other tagged bookings."""
    tagged_bookings = dated_bookings(
        raw_webhooks, None, "event_type_uri", *TRACKING_TAGS
    ).filter(normalized(col("utm_source")).isNotNull())
    is_training = col("learn")
    examples = materialize(
        with_channel(tagged_bookings, channel_map, "left").select(
            "invitee_uri",
            col("marketing_channel").alias("known_channel"),
            array(
                *(
                    concat(lit(f"{name}="), normalize_tag(col(name)))
                    for name in TRACKING_TAGS
                )
            ).alias("tags"),
            (col("marketing_channel").isNotNull() & (col("day") < cutoff)).alias(
                "learn"
            ),
        )
    )
    classified = classify(examples.filter(is_training), examples.filter(~is_training))
    predictions = classified.select("invitee_uri", "known_channel", "predicted_channel")
    is_correct = col("known_channel") == col("predicted_channel")
    metrics = compute_aggregates(predictions, accuracy=avg(is_correct.cast("int")))
    return report_metrics("tracking tag model", predictions, **metrics.asDict())
