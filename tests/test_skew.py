"""Tests that a hot key holding half of all rows is distributed across tasks. The data is synthetic."""

from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, spark_partition_id

from bookyield import definitions
from bookyield.cli import get_query_registry
from bookyield.reports import people
from bookyield.session import temporary_settings
from bookyield.sources.inputs import Inputs
from bookyield.sources.webhooks import CANCELED, CREATED
from bookyield.streaming.live_tables import join_cancellations
from tests.builders import (
    document,
    download,
    make_spend_line,
    make_webhook_rows,
    write_inputs,
)
from tests.comparison import assert_same_rows, run_sql

ROW_COUNT = 12_000
# Smaller shuffles contain partial aggregates, so their skew does not matter.
LARGE_SHUFFLE_BYTES = 100_000


@pytest.fixture(scope="module")
def hot_tables(tmp_path_factory) -> str:
    """Write skewed inputs: half the bookings share an email and ad, and half the downloads share a file name."""
    rng = Random(8)
    payloads, downloads = [], []
    for i in range(ROW_COUNT):
        key = "hot" if i % 2 else rng.randbytes(4).hex()
        timestamp = (datetime(2025, 3, 1) + timedelta(seconds=20 * i)).isoformat()
        fields = {
            "email": key,
            "name": rng.randbytes(12).hex(),
            "tracking": {"utm_content": key},
        }
        payloads.append(document(rng.randbytes(24).hex(), at=timestamp, **fields))
        downloads.append(
            download(
                key,
                timestamp,
                [make_spend_line(rng.randrange(10**6) / 100) for _ in range(3)],
            )
        )
    data_dir = tmp_path_factory.mktemp("hot")
    return write_inputs(
        data_dir, raw_webhooks=make_webhook_rows(*payloads), raw_campaign_data=downloads
    )


def shuffle_partition_sizes(plan) -> Iterator[list[int]]:
    """Yield the partition sizes in bytes for each shuffle in an executed plan."""
    leaves = plan.collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.nodeName() == "ShuffleQueryStage":
            yield list(leaf.mapStats().get().bytesByPartitionId())
        if leaf.nodeName().endswith("QueryStage"):
            yield from shuffle_partition_sizes(leaf.plan())


def max_partition_share(executed_df: DataFrame) -> float:
    """Return the maximum fraction of any large shuffle's bytes that goes to a single partition."""
    shuffles = shuffle_partition_sizes(
        executed_df._jdf.queryExecution().executedPlan().executedPlan()
    )
    return max(
        max(sizes) / sum(sizes)
        for sizes in shuffles
        if sum(sizes) > LARGE_SHUFFLE_BYTES
    )


def test_plain_window_sends_hot_key_to_single_partition(spark, hot_tables):
    previous_uri = lag("invitee_uri").over(
        Window.partitionBy("person").orderBy("created_at")
    )
    baseline_df = (
        Inputs(spark, hot_tables).dated_bookings("person").select(previous_uri)
    )
    baseline_df.collect()
    assert max_partition_share(baseline_df) > 0.4


@pytest.mark.parametrize(
    "name",
    [
        "daily_cost_per_booking",
        "multi_touch_attribution",
        "net_cost_per_booking",
        "repeat_booking_cohorts",
        "spend_revisions",
        "top_ad_content",
    ],
)
def test_query_avoids_partition_skew_and_matches_reference_sql(spark, hot_tables, name):
    result = get_query_registry()[name](spark, hot_tables)
    assert_same_rows(result, run_sql(hot_tables, definitions.statement(name)))
    assert max_partition_share(result) < 0.2


def test_contact_history_avoids_partition_skew(spark, hot_tables):
    bookings = Inputs(spark, hot_tables).dated_bookings(
        "person", "invitee_full_name", "invitee_timezone"
    )
    history = people.contact_history(bookings)
    assert_same_rows(
        history, run_sql(hot_tables, definitions.statement("invitee_contact_history"))
    )
    assert max_partition_share(history) < 0.2


def test_cancellation_join_distributes_hot_uri_within_single_hour(spark):
    timestamps = [datetime(2025, 3, 1) + timedelta(seconds=i) for i in range(3600)]
    rows = [(CREATED, "hot", "search", ts) for ts in timestamps] + [
        (CANCELED, "hot", None, timestamps[2999])
    ]
    schema = "webhook_event_type string, invitee_uri string, marketing_channel string, created_at timestamp"
    # Stream-stream joins use neither broadcasting nor adaptive query execution.
    streaming_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, streaming_conf):
        matches = join_cancellations(
            spark.createDataFrame(rows, schema), timedelta(days=7), lanes=32
        )
        matched_rows = matches.select(
            "booked_at", spark_partition_id().alias("task")
        ).collect()
    assert sorted(row.booked_at for row in matched_rows) == timestamps[:3000]
    assert (
        max(Counter(row.task for row in matched_rows).values()) < len(matched_rows) / 3
    )
