"""Validate the models against brute-force references, holdout sets and synthetic data with known ground truth."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, concat, lit, timestamp_seconds, when

from bookyield.definitions import with_parsed_input_ctes
from bookyield.models import cancellation, forecast, queries, response, tracking
from bookyield.operators.keys import BROADCAST_LIMIT_BYTES, lookup_small
from bookyield.reports.attribution import markov_attribution
from bookyield.reports.queries import markov_channel_attribution
from bookyield.sources.inputs import Inputs
from bookyield.sources.webhooks import CANCELED
from tests.builders import (
    document,
    download,
    make_ledger,
    make_spend_line,
    make_webhook_rows,
    write_inputs,
)
from tests.comparison import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["awkward_tables", "medium_tables"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_reference_table(data_dir: str, query: str) -> pa.Table:
    return run_sql(data_dir, with_parsed_input_ctes(query))


def test_cancellation_risk_meets_auc_threshold_on_holdout(spark, medium_tables):
    bookings_df = Inputs(spark, medium_tables).dated_bookings(
        *cancellation.BOOKING_COLUMNS
    )
    scored = cancellation.predict_cancellation_risk(
        bookings_df, queries.TRAINING_CUTOFF
    )
    predictions = scored.predictions.toPandas()
    positive_scores, negative_scores = (
        predictions.cancel_probability[predictions.canceled == label].to_numpy()
        for label in (True, False)
    )
    auc = (1 + np.sign(positive_scores[:, None] - negative_scores).mean()) / 2
    assert auc >= 0.68
    assert scored.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_cancellation_risk_scores_all_holdout_bookings_without_label_leakage(
    spark, awkward_tables
):
    bookings_df = Inputs(spark, awkward_tables).dated_bookings(
        *cancellation.BOOKING_COLUMNS
    )
    flipped_df = bookings_df.withColumn(
        "canceled", col("canceled") != (col("day") >= queries.TRAINING_CUTOFF)
    )
    predictions_df = cancellation.predict_cancellation_risk(
        bookings_df, queries.TRAINING_CUTOFF
    ).predictions
    flipped_predictions_df = cancellation.predict_cancellation_risk(
        flipped_df, queries.TRAINING_CUTOFF
    ).predictions
    expected_holdout = query_reference_table(
        awkward_tables,
        "SELECT invitee_uri, canceled FROM dated_bookings WHERE day >= '2025-03-20'",
    )
    assert_same_rows(predictions_df.drop("cancel_probability"), expected_holdout)
    assert_same_rows(
        predictions_df.drop("canceled"), flipped_predictions_df.drop("canceled")
    )
    assert all(0 <= probability <= 1 for _, _, probability in rows_of(predictions_df))


def test_channel_classifier_meets_accuracy_threshold_on_holdout(spark, medium_tables):
    inputs = Inputs(spark, medium_tables)
    scored = tracking.predict_channel_from_tags(
        inputs["raw_webhooks"], inputs["channel_map"], queries.TRAINING_CUTOFF
    )
    predictions = scored.predictions.toPandas().dropna(subset="known_channel")
    assert scored.quality["accuracy"] == pytest.approx(
        (predictions.known_channel == predictions.predicted_channel).mean()
    )
    assert scored.quality["accuracy"] >= 0.88


def test_channel_classifier_labels_all_tagged_bookings_outside_training_set(
    spark, awkward_tables
):
    predictions_df = queries.channel_from_tracking_model(spark, awkward_tables)
    reference_sql = """SELECT invitee_uri, marketing_channel FROM any_page_bookings
        WHERE day IS NOT NULL AND trim(tracking ->> 'utm_source') <> ''
            AND (marketing_channel IS NULL OR day >= '2025-03-20')"""
    labelled_df = predictions_df.dropna(subset="predicted_channel")
    assert_same_rows(
        labelled_df.drop("predicted_channel"),
        query_reference_table(awkward_tables, reference_sql),
    )


def test_models_handle_single_training_booking(spark, tmp_path):
    payload_fields = {"email": "ann@mail.example", "tracking": {"utm_source": "a"}}
    documents = [
        document("early", **payload_fields),
        document("late", at="2025-04-13T10:00:00Z", channel="video", **payload_fields),
    ]
    data_dir = write_inputs(tmp_path, raw_webhooks=make_webhook_rows(*documents))
    assert_same_rows(
        queries.cancellation_risk_model(spark, data_dir), [("late", False, 1 / 3)]
    )
    assert rows_of(queries.channel_from_tracking_model(spark, data_dir)) == [
        ("late", "video", "search")
    ]
    assert rows_of(queries.invitee_segments(spark, data_dir)) == [
        ("ann@mail.example", 2, 0.0, 13, 0)
    ]
    assert (
        queries.daily_bookings_forecast(spark, data_dir)
        .where("forecast_bookings BETWEEN 0 AND 1")
        .count()
        == 7
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_tables):
    scored = forecast.forecast_next_week(
        Inputs(spark, large_tables).dated_bookings("account_id"), queries.FORECAST_START
    )
    daily_counts = {
        row[:3]: row[3]
        for row in rows_of(query_reference_table(large_tables, "FROM daily_bookings"))
    }
    errors = np.array(
        [
            (
                predicted - actual,
                daily_counts.get((account, channel, day - timedelta(days=7)), 0)
                - actual,
            )
            for account, channel, day, actual, predicted in rows_of(scored.predictions)
        ]
    )
    model_rmse, baseline_rmse = np.sqrt((errors**2).mean(axis=0))
    assert model_rmse <= 0.9 * baseline_rmse
    assert scored.quality == pytest.approx(
        {"rmse": model_rmse, "rmse_of_last_week": baseline_rmse}
    )


def test_forecast_covers_all_known_series_without_lookahead(spark, awkward_tables):
    bookings_df = Inputs(spark, awkward_tables).dated_bookings("account_id")
    history_df = bookings_df.where(col("day") < queries.FORECAST_START)
    forecast_df, history_only_forecast_df = (
        forecast.forecast_next_week(df, queries.FORECAST_START).predictions
        for df in (bookings_df, history_df)
    )
    reference_sql = """SELECT account_id, marketing_channel, day, coalesce(bookings, 0)
        FROM (
            SELECT DISTINCT account_id, marketing_channel, DATE '2025-04-12' + unnest(range(7))::INT AS day
            FROM daily_bookings known WHERE known.day < '2025-04-12'
        ) LEFT JOIN daily_bookings USING (account_id, marketing_channel, day)"""
    assert_same_rows(
        forecast_df.where("forecast_bookings >= 0").drop("forecast_bookings"),
        query_reference_table(awkward_tables, reference_sql),
    )
    assert_same_rows(
        forecast_df.drop("actual_bookings"),
        history_only_forecast_df.drop("actual_bookings"),
    )


def test_forecast_tracks_high_volume_level_shift_and_smooths_sparse_series(spark):
    weekly_counts = {
        "busy": [200] * 6 + [400] * 4 + [800] * 2,
        "sparse": [2, 0, 4, 0, 4, 0, 4, 0, 4, 0, 4, 0],
    }
    rows = [
        {
            "account_id": 1,
            "marketing_channel": channel,
            "day": queries.FORECAST_START - timedelta(weeks=12 - week),
        }
        for channel, counts in weekly_counts.items()
        for week, count in enumerate(counts)
        for _ in range(count)
    ]
    scored = forecast.forecast_next_week(
        spark.createDataFrame(pa.Table.from_pylist(rows)), queries.FORECAST_START
    )
    volumes = dict(
        rows_of(
            scored.predictions.groupBy("marketing_channel").sum("forecast_bookings")
        )
    )
    assert volumes == pytest.approx({"busy": 800, "sparse": 2}, rel=0.1)


def test_four_segments_explain_most_invitee_feature_variance(spark, data_dir):
    segments_df = queries.invitee_segments(spark, data_dir)
    profiles_sql = """SELECT person, count(*), avg(canceled::INT), DATE '2025-04-26' - max(day)
        FROM dated_bookings WHERE person IS NOT NULL GROUP BY person"""
    assert_same_rows(
        segments_df.drop("segment"), query_reference_table(data_dir, profiles_sql)
    )

    invitees = segments_df.toPandas()
    features = invitees[["canceled_share", "idle_days"]].assign(
        often=np.log(invitees.bookings)
    )
    features = (features - features.mean()) / features.std()
    residuals = features - features.groupby(invitees.segment).transform("mean")
    assert set(invitees.segment) == {0, 1, 2, 3}
    assert (residuals**2).sum().sum() <= 0.45 * (features**2).sum().sum()


def test_linear_response_matches_least_squares(spark, data_dir):
    observations = query_reference_table(
        data_dir,
        """SELECT l.marketing_channel, l.bookings, 1.0::DOUBLE AS one, l.spend, coalesce(p.spend, 0) AS previous
        FROM ledger l LEFT JOIN daily_spend p
            ON p.account_id = l.account_id AND p.marketing_channel = l.marketing_channel AND p.day = l.day - 1
        WHERE l.spend IS NOT NULL""",
    ).to_pandas()
    expected = []
    for channel, group in observations.groupby("marketing_channel"):
        coefficients, _, rank, _ = np.linalg.lstsq(
            group[["one", "spend", "previous"]], group.bookings
        )
        if group.bookings.any():
            expected.append(
                (
                    channel,
                    len(group),
                    *(coefficients.tolist() if rank == 3 else [None] * 3),
                )
            )
    assert_same_rows(queries.spend_response_model(spark, data_dir), expected)


def test_linear_response_is_null_without_unique_solution(spark):
    spend_by_channel = {
        "flat": [0.1] * 30,
        "rising": [0.1 * day for day in range(1, 31)],
        "short": [3.0, 5.0],
    }
    series = {
        (1, channel): [(day % 3, spend) for day, spend in enumerate(daily_spend)]
        for channel, daily_spend in spend_by_channel.items()
    }
    coefficients_df = response.fit_linear_response(make_ledger(spark, series))
    assert rows_of(coefficients_df) == [
        (channel, len(daily_spend), None, None, None)
        for channel, daily_spend in spend_by_channel.items()
    ]


def test_recovers_elasticities_despite_confounding_by_account_size(spark):
    rng = np.random.default_rng(5)
    true_elasticities = {"saturated": 0.3, "elastic": 0.8}
    series = {(1, "unseen"): [(0, 50.0)] * 60}
    for account in range(1, 21):
        for channel, elasticity in true_elasticities.items():
            daily_spend = 20 * account * rng.lognormal(0, 0.6, 60)
            daily_bookings = rng.poisson(
                2 * account * (daily_spend / 100) ** elasticity
            )
            series[account, channel] = list(
                zip(daily_bookings.tolist(), daily_spend.tolist())
            )
    curves_df = response.fit_response_curves(make_ledger(spark, series))
    assert dict(
        rows_of(curves_df.select("marketing_channel", "elasticity").distinct())
    ) == true_elasticities | {"unseen": None}
    for account, _, _, elasticity, effectiveness in rows_of(
        curves_df.where("account_id > 10")
    ):
        assert effectiveness == pytest.approx(2 * account / 100**elasticity, rel=0.1)


def test_reallocation_matches_grid_search_optimum(spark):
    rng = np.random.default_rng(6)
    curves = pd.DataFrame(
        {
            "account_id": np.repeat(np.arange(12), 3),
            "marketing_channel": ["a", "b", "c"] * 12,
            "daily_spend": rng.uniform(20, 200, 36),
            "elasticity": rng.uniform(0.2, 0.6, 36),
            "effectiveness": rng.uniform(0.5, 1.5, 36),
        }
    )
    proposals = response.reallocate_budget(
        spark.createDataFrame(pa.Table.from_pandas(curves))
    ).toPandas()
    for account, account_curves in curves.groupby("account_id"):
        current_spend = account_curves.daily_spend.to_numpy()
        grid_a, grid_b = np.meshgrid(
            *(np.linspace(spend / 2, spend * 2, 400) for spend in current_spend[:2])
        )
        allocations = np.column_stack(
            [
                grid_a.ravel(),
                grid_b.ravel(),
                current_spend.sum() - grid_a.ravel() - grid_b.ravel(),
            ]
        )
        allocations = allocations[
            (allocations[:, 2] >= current_spend[2] / 2)
            & (allocations[:, 2] <= current_spend[2] * 2)
        ]
        max_bookings = (
            allocations ** account_curves.elasticity.to_numpy()
            @ account_curves.effectiveness.to_numpy()
        ).max()
        assert (
            max_bookings - 1e-9
            <= proposals.proposed_bookings[proposals.account_id == account].sum()
            <= max_bookings * 1.005
        )


def test_reallocation_preserves_budget_respects_bounds_and_never_reduces_bookings(
    spark, data_dir
):
    proposals = queries.budget_reallocation(spark, data_dir).toPandas()
    account_totals = proposals.groupby("account_id").sum(numeric_only=True)
    assert np.allclose(account_totals.proposed_spend, account_totals.daily_spend)
    assert (
        account_totals.proposed_bookings >= account_totals.daily_bookings - 1e-9
    ).all()
    elasticities_by_account = proposals.groupby("account_id").elasticity
    can_reallocate = (elasticities_by_account.size() > 1) & (
        elasticities_by_account.count() > 0
    )
    assert (account_totals.proposed_bookings > account_totals.daily_bookings).equals(
        can_reallocate
    )
    assert (proposals.proposed_spend / proposals.daily_spend).between(0.5, 2).all()
    non_converting = proposals[proposals.elasticity.isna()]
    assert (
        non_converting.proposed_spend < non_converting.daily_spend
    ).tolist() == can_reallocate[non_converting.account_id].tolist()


def test_reallocation_normalizes_channels_ignores_unmapped_and_reduces_non_converting_spend(
    spark, tmp_path
):
    spend_lines = [
        make_spend_line(6),
        make_spend_line(4, channel="Search "),
        make_spend_line(100, channel="video"),
        make_spend_line(7, channel="print"),
    ]
    downloads = [download("a", "t", spend_lines)]
    data_dir = write_inputs(
        tmp_path,
        raw_webhooks=make_webhook_rows(document("u")),
        raw_campaign_data=downloads,
    )
    proposals_df = queries.budget_reallocation(spark, data_dir).select(
        "marketing_channel", "daily_spend", "proposed_spend"
    )
    assert_same_rows(proposals_df, [("search", 10.0, 20.0), ("video", 100.0, 90.0)])


def test_markov_attribution_matches_iterative_reference(spark, data_dir):
    journeys_sql = """SELECT list(marketing_channel ORDER BY created_at, invitee_uri),
            last(canceled ORDER BY created_at, invitee_uri)
        FROM dated_bookings WHERE person IS NOT NULL GROUP BY person"""
    transitions = defaultdict(Counter)
    for channels, canceled in rows_of(query_reference_table(data_dir, journeys_sql)):
        for source, target in pairwise(
            ["<start>", *channels, "<lost>" if canceled else "<won>"]
        ):
            transitions[source][target] += 1

    def compute_conversion_probability(removed_channel: str | None) -> float:
        probabilities = defaultdict(float, {"<won>": 1.0})
        for _ in range(2000):
            for state in transitions.keys() - {removed_channel}:
                weighted_sum = sum(
                    probabilities[target] * count
                    for target, count in transitions[state].items()
                )
                probabilities[state] = weighted_sum / transitions[state].total()
        return probabilities["<start>"]

    removal_effects = {
        channel: 1
        - compute_conversion_probability(channel) / compute_conversion_probability(None)
        for channel in transitions.keys() - {"<start>"}
    }
    conversions_per_effect = sum(
        targets["<won>"] for targets in transitions.values()
    ) / sum(removal_effects.values())
    expected = [
        (channel, effect, effect * conversions_per_effect)
        for channel, effect in removal_effects.items()
    ]
    assert_same_rows(markov_channel_attribution(spark, data_dir), expected)


def test_markov_attribution_is_null_without_conversions(spark, tmp_path):
    documents = [document("u", email="ann@mail.example"), document("u", CANCELED)]
    data_dir = write_inputs(tmp_path, raw_webhooks=make_webhook_rows(*documents))
    assert rows_of(markov_channel_attribution(spark, data_dir)) == [
        ("search", None, None)
    ]


def test_markov_attribution_handles_high_channel_cardinality(spark):
    id_columns = dict.fromkeys(
        ["person", "invitee_uri", "marketing_channel"], col("id").cast("string")
    )
    event_columns = {"created_at": timestamp_seconds("id"), "canceled": lit(False)}
    bookings_df = spark.range(1001).withColumns(id_columns | event_columns)
    assert_same_rows(
        markov_attribution(bookings_df),
        [(str(channel_id), 1 / 1001, 1.0) for channel_id in range(1001)],
    )


def test_channel_classifier_learns_singleton_tags_in_large_vocabulary(spark):
    channel = (
        when(col("id") % 3 == 0, "video").otherwise("search").alias("known_channel")
    )
    examples_df = spark.range(300_000).select(
        channel, array(col("id").cast("string")).alias("tags")
    )
    assert (
        tracking.classify(examples_df, examples_df)
        .where("predicted_channel <> known_channel")
        .isEmpty()
    )


def test_scoring_plan_has_no_explode_aggregate_sort_or_hash_shuffle(spark, capsys):
    tags = array(*(concat(lit(f"{n}="), col("id") % n) for n in (2, 5, 11))).alias(
        "tags"
    )
    examples_df = spark.range(500).select(
        (col("id") % 7).cast("string").alias("known_channel"), tags
    )
    tracking.classify(examples_df, examples_df).explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and not re.search(
        "Generate|Aggregate|Sort|hashpartitioning", plan
    )


@pytest.mark.parametrize(
    "limit", [BROADCAST_LIMIT_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_channel_classifier_matches_reference_naive_bayes(spark, monkeypatch, limit):
    monkeypatch.setattr(
        tracking, "lookup_small", partial(lookup_small, broadcast_limit=limit)
    )
    rng = Random(3)
    vocabulary = [None, *"abcdefghijklmnopqrstuvwxyz"]
    channels = ["search"] * 24 + ["video", "social"] * 3
    training_rows = [
        (channel, rng.choices(vocabulary[:20], k=2)) for channel in channels
    ]
    tag_counts = Counter(
        (channel, tag) for channel, tags in training_rows for tag in tags if tag
    )

    def predict_reference(tags: list | None) -> str:
        scores = []
        for channel, booking_count in Counter(channels).items():
            prior = booking_count / len(channels)
            if weight := sum(
                math.log1p(tag_counts[channel, tag] / (2 * prior)) for tag in tags or []
            ):
                scores.append((round(weight + math.log(prior), 9), channel))
        return max(scores)[1] if scores else "search"

    scoring_rows = (
        list(
            enumerate(
                [
                    None,
                    *(rng.choices(vocabulary, k=rng.randint(0, 3)) for _ in range(300)),
                ]
            )
        )
        * 2
    )
    predictions_df = tracking.classify(
        spark.createDataFrame(
            training_rows, "known_channel string, tags array<string>"
        ),
        spark.createDataFrame(scoring_rows, "id long, tags array<string>"),
    )
    assert_same_rows(
        predictions_df.drop("tags"),
        [(row_id, predict_reference(tags)) for row_id, tags in scoring_rows],
    )
