"""Multi-touch and Markov chain attribution across marketing channels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, struct, unix_micros

from bookyield.functions.times import (
    MICROS_PER_HOUR,
    SECONDS_PER_HOUR,
    periods_since_epoch,
)
from bookyield.operators.timeline import along_timeline


def multi_touch(dated_bookings: DataFrame, half_life_hours: float = 168) -> DataFrame:
    """Compute first-touch, last-touch, linear and time-decay attribution by channel, with one credit per `person`.

    Bookings are pre-aggregated by person, channel and half-life period to bound the number of rows per person.
    """
    sort_key = struct("created_at", "invitee_uri")
    half_lives = unix_micros("created_at") / (half_life_hours * MICROS_PER_HOUR)
    touches = (
        dated_bookings.filter(col("person").isNotNull())
        .withColumn("period", floor(half_lives))
        .groupBy("person", "marketing_channel", "period")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("touches"),
            F.sum(F.pow(lit(2), half_lives - col("period"))).alias("weight"),
        )
    )
    person_window = Window.partitionBy("person")
    # Rescale weights from their own period to the person's latest period to avoid overflow.
    decay = F.pow(lit(2), col("period") - F.max("period").over(person_window))
    credit_by_model = {
        "first_touch": (col("first") == F.min("first").over(person_window)).cast("int"),
        "last_touch": (col("last") == F.max("last").over(person_window)).cast("int"),
        "linear_credit": col("touches") / F.sum("touches").over(person_window),
        "decay_credit": col("weight") / F.sum("weight").over(person_window),
    }
    return (
        touches.withColumn("weight", col("weight") * decay)
        .withColumns(credit_by_model)
        .groupBy("marketing_channel")
        .agg(*(F.sum(name).alias(name) for name in credit_by_model))
    )


def count_journey_transitions(dated_bookings: DataFrame) -> DataFrame:
    """Count transitions from `origin` (null at journey start) to each channel, and those that end in a conversion.

    A journey converts, and is counted in `wins`, if its last booking is not `canceled`.
    """
    transitions = along_timeline(
        dated_bookings.filter(col("person").isNotNull()),
        ["person"],
        ["created_at", "invitee_uri"],
        periods_since_epoch(col("created_at"), SECONDS_PER_HOUR),
        previous={"origin": col("marketing_channel")},
        following={"next_at": col("created_at")},
    )
    return transitions.groupBy("origin", "marketing_channel").agg(
        count("*").alias("steps"),
        count_if(col("next_at").isNull() & ~col("canceled")).alias("wins"),
    )


def _removal_effects(
    start_counts: np.ndarray, transition_counts: np.ndarray, conversions: np.ndarray
) -> np.ndarray:
    """Compute the relative drop in conversion probability when each channel is removed, given transition counts.

    The drop is the probability of reaching the channel times the probability of converting from it. Both come
    from the absorbing Markov chain's fundamental matrix, so a single inversion covers all channels.
    """
    visit_counts = start_counts + transition_counts.sum(axis=0)
    fundamental_matrix = np.linalg.inv(
        np.eye(len(start_counts)) - transition_counts / visit_counts[:, None]
    )
    start_probs = start_counts / start_counts.sum()
    conversion_probs = fundamental_matrix @ (conversions / visit_counts)
    reach_probs = (start_probs @ fundamental_matrix) / np.diag(fundamental_matrix)
    return reach_probs * conversion_probs / (start_probs @ conversion_probs)


def markov_attribution(dated_bookings: DataFrame) -> DataFrame:
    """Attribute conversions to channels in proportion to their removal effects.

    Only the output of `count_journey_transitions` is collected to the driver; its size is bounded by the channel map.
    """
    transitions = count_journey_transitions(dated_bookings).collect()
    channels = sorted({row.marketing_channel for row in transitions})
    channel_index = {channel: i for i, channel in enumerate(channels)}
    start_counts = np.zeros(len(channels))
    conversions = np.zeros(len(channels))
    transition_counts = np.zeros((len(channels), len(channels)))
    for row in transitions:
        target = channel_index[row.marketing_channel]
        conversions[target] += row.wins
        if row.origin is None:
            start_counts[target] = row.steps
        else:
            transition_counts[channel_index[row.origin], target] = row.steps

    effects = credit = [None] * len(channels)
    if conversions.any():
        effects = _removal_effects(start_counts, transition_counts, conversions)
        credit = conversions.sum() * effects / effects.sum()
    result = {
        "marketing_channel": pa.array(channels, pa.string()),
        "removal_effect": pa.array(effects, pa.float64()),
        "attributed_wins": pa.array(credit, pa.float64()),
    }
    return dated_bookings.sparkSession.createDataFrame(pa.table(result))
