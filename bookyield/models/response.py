"""Spend response models and per-account budget optimisation, both based on `ledger.entries`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    exp,
    get,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    var_pop,
    when,
)

from bookyield.operators.daily import day_range_window
from bookyield.operators.keys import lookup_small
from bookyield.operators.reuse import materialize
from bookyield.reports.ledger import SERIES_KEY, day_with_bookings, aggregate_totals

# Predictors are treated as collinear if their squared correlation is within this tolerance of 1.
_COLLINEARITY_TOLERANCE = 1e-12

# Candidate elasticities for the grid search. All are below 1 to enforce diminishing returns.
_ELASTICITIES = [step / 20 for step in range(1, 20)]
# Prior strength, in bookings, for shrinking each account's effectiveness towards the channel average.
_PRIOR_BOOKINGS = 2
# Enough iterations to find the common marginal return to double precision.
_BISECTION_STEPS = 60
# Lower bound on the marginal return, to avoid log(0).
_MIN_MARGINAL_RETURN = 1e-100


def fit_linear_response(ledger: DataFrame) -> DataFrame:
    """Fit a least squares regression of daily bookings on same-day and previous-day spend for each channel.

    With two predictors there is a closed-form solution in means and covariances, so one aggregation fits all channels.
    """
    spend = col("spend")
    prev_spend = col("previous_spend")
    bookings = col("bookings")
    observations = (
        aggregate_totals(ledger, *SERIES_KEY, "day")
        .filter(spend.isNotNull())
        .withColumn(
            "previous_spend",
            coalesce(F.sum(spend).over(day_range_window(SERIES_KEY, -1, -1)), lit(0.0)),
        )
    )
    spend_var = var_pop(spend)
    prev_spend_var = var_pop(prev_spend)
    predictor_cov = covar_pop(spend, prev_spend)
    bookings_spend_cov = covar_pop(bookings, spend)
    bookings_prev_spend_cov = covar_pop(bookings, prev_spend)
    determinant = spend_var * prev_spend_var - predictor_cov * predictor_cov
    is_full_rank = (
        (F.min(spend) < F.max(spend))
        & (F.min(prev_spend) < F.max(prev_spend))
        & (determinant > _COLLINEARITY_TOLERANCE * spend_var * prev_spend_var)
    )
    spend_coef = when(
        is_full_rank,
        (bookings_spend_cov * prev_spend_var - bookings_prev_spend_cov * predictor_cov)
        / determinant,
    )
    prev_spend_coef = when(
        is_full_rank,
        (bookings_prev_spend_cov * spend_var - bookings_spend_cov * predictor_cov)
        / determinant,
    )
    return (
        observations.groupBy("marketing_channel")
        .agg(
            count("*").alias("observations"),
            (
                avg(bookings)
                - spend_coef * avg(spend)
                - prev_spend_coef * avg(prev_spend)
            ).alias("intercept"),
            spend_coef.alias("same_day_effect"),
            prev_spend_coef.alias("previous_day_effect"),
            (F.max(bookings) > 0).alias("has_bookings"),
        )
        .filter("has_bookings")
        .drop("has_bookings")
    )


def fit_response_curves(ledger: DataFrame) -> DataFrame:
    """Fit daily bookings = `effectiveness` * spend ** `elasticity` for each account and channel.

    Each channel has one elasticity, estimated only from within-account variation so that account size does not
    confound it. A single-pass grid search maximises the Poisson likelihood, with per-account effectiveness
    profiled out. Only days with positive spend are used, limited to the date range of the account's bookings
    if it has any. A channel with no bookings in any account gets a null elasticity and an effectiveness of 0.
    """
    account_window = Window.partitionBy("account_id")
    in_booking_range = col("day").between(
        F.min(day_with_bookings()).over(account_window),
        F.max(day_with_bookings()).over(account_window),
    )
    series = materialize(
        aggregate_totals(ledger, *SERIES_KEY, "day")
        .withColumn("observed", coalesce(in_booking_range, lit(True)))
        .filter(col("observed") & (col("spend") > 0))
        .groupBy(*SERIES_KEY)
        .agg(
            avg("spend").alias("daily_spend"),
            F.sum("bookings").alias("bookings"),
            F.sum(col("bookings") * log("spend")).alias("booked_log_spend"),
            array(
                *(F.sum(F.pow("spend", exponent)) for exponent in _ELASTICITIES)
            ).alias("exposures"),
        )
    )

    def evaluate_candidate(index: int, elasticity: float) -> Column:
        exposure = col("exposures")[index]
        return struct(
            F.sum(
                elasticity * col("booked_log_spend") - col("bookings") * log(exposure)
            ).alias("likelihood"),
            lit(index).alias("place"),
            lit(elasticity).alias("elasticity"),
            try_divide(F.sum(exposure), F.sum("bookings")).alias(
                "exposure_per_booking"
            ),
        )

    best_fit = greatest(
        *(
            evaluate_candidate(index, elasticity)
            for index, elasticity in enumerate(_ELASTICITIES)
        )
    )
    channel_fits = series.groupBy("marketing_channel").agg(
        when(F.sum("bookings") > 0, best_fit).alias("fit")
    )
    exposure = get("exposures", col("fit.place")) + _PRIOR_BOOKINGS * col(
        "fit.exposure_per_booking"
    )
    effectiveness = coalesce((col("bookings") + _PRIOR_BOOKINGS) / exposure, lit(0.0))
    fitted_series = lookup_small(series, channel_fits, ["marketing_channel"])
    return fitted_series.select(
        *SERIES_KEY,
        "daily_spend",
        "fit.elasticity",
        effectiveness.alias("effectiveness"),
    )


def reallocate_budget(curves: DataFrame, max_factor: float = 2.0) -> DataFrame:
    """Allocate each account's daily budget across channels to maximise the bookings `fit_response_curves` predicts.

    At the optimum, marginal returns are equal across channels; bisection finds the marginal return at which total
    spend equals the budget. Spend is scaled up or down by at most `max_factor`, since the curves are unreliable
    far from historical spend. Channels with zero effectiveness are reduced first.
    """
    spend = col("daily_spend")
    elasticity = coalesce("elasticity", lit(0.0))
    marginal_return = col("effectiveness") * elasticity * F.pow(spend, elasticity - 1)
    log_return = log(greatest(marginal_return, lit(_MIN_MARGINAL_RETURN)))
    channel_params = struct(
        log_return.alias("log_return"), spend, elasticity.alias("elasticity")
    )

    def compute_spend(channel: Column, target_log_return: Column) -> Column:
        factor = exp(
            (channel["log_return"] - target_log_return) / (1 - channel["elasticity"])
        )
        return channel["daily_spend"] * least(
            greatest(factor, lit(1 / max_factor)), lit(max_factor)
        )

    def bisect_bounds(bounds: Column, _: Column) -> Column:
        midpoint = (bounds[0] + bounds[1]) / 2
        excess_spend = aggregate(
            "rivals",
            lit(0.0),
            lambda acc, channel: acc
            + compute_spend(channel, midpoint)
            - channel["daily_spend"],
        )
        return when(excess_spend > 0, array(midpoint, bounds[1])).otherwise(
            array(bounds[0], midpoint)
        )

    def predict_bookings(spend_col: str) -> Column:
        return col("effectiveness") * F.pow(spend_col, elasticity)

    log_returns = col("rivals.log_return")
    initial_bounds = array(array_min(log_returns), array_max(log_returns))
    final_bounds = aggregate(
        sequence(lit(1), lit(_BISECTION_STEPS)), initial_bounds, bisect_bounds
    )
    return (
        # Each account's list has one entry per channel, so its size is bounded by the channel map.
        curves.withColumn(
            "rivals",
            collect_list(channel_params).over(Window.partitionBy("account_id")),
        )
        .withColumn("proposed_spend", compute_spend(channel_params, final_bounds[0]))
        .select(
            *SERIES_KEY,
            "elasticity",
            "daily_spend",
            "proposed_spend",
            predict_bookings("daily_spend").alias("daily_bookings"),
            predict_bookings("proposed_spend").alias("proposed_bookings"),
        )
    )
