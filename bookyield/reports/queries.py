"""Report entry points. Each reads a directory of input tables or a warehouse and parses only the webhook fields it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bookyield.reports import (
    attribution,
    bookings,
    cancellations,
    costs,
    estimates,
    events,
    hosts,
    ledger,
    people,
    spend,
)
from bookyield.sinks import layout
from bookyield.sources.inputs import Inputs


def daily_cost_per_booking(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute cost per booking by account, channel and day."""
    return costs.daily_cost(ledger.read(Inputs.of(spark, data)))


def aligned_cost_per_booking(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute each channel's cost per booking over the overlap of its spend and booking date ranges."""
    return costs.aligned_cost(ledger.read(Inputs.of(spark, data)))


def rolling_cost_per_booking(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute the rolling seven-day cost per booking by account, channel and day."""
    return costs.rolling_cost(ledger.read(Inputs.of(spark, data)))


def monthly_channel_rollup(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Aggregate bookings, spend and cost by month and channel, with subtotals and a grand total."""
    return costs.monthly_rollup(ledger.read(Inputs.of(spark, data)))


def cost_change_drivers(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Decompose each account's month-over-month change in cost per booking into price and mix effects by channel."""
    return costs.change_drivers(ledger.read(Inputs.of(spark, data)))


def weekly_channel_leaderboard(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Rank each account's channels by weekly bookings."""
    return costs.weekly_leaderboard(ledger.read(Inputs.of(spark, data)))


def campaign_spend_allocation(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Allocate channel spend to UTM campaigns in proportion to their bookings."""
    return costs.allocate_spend_to_campaigns(
        ledger.read(Inputs.of(spark, data), "utm_campaign")
    )


def net_cost_per_booking(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute each channel's cost per non-canceled booking and per person acquired."""
    inputs = Inputs.of(spark, data)
    return costs.net_cost(inputs.bookings("person", "canceled"), inputs.current_spend())


def spend_spikes(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Detect days on which an account's channel spend far exceeds its median over the previous two weeks."""
    return spend.detect_spikes(Inputs.of(spark, data).current_spend())


def spend_carryover(
    spark: SparkSession, data: str | Inputs, retention: float = 0.5
) -> DataFrame:
    """Compute daily adstock (spend carried over with geometric decay) by account and channel."""
    return spend.compute_adstock(Inputs.of(spark, data).current_spend(), retention)


def spend_dry_spells(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find streaks in which an account kept spending on a channel that had stopped generating bookings."""
    return spend.find_zero_booking_streaks(ledger.read(Inputs.of(spark, data)))


def booking_spend_as_of(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """As-of join each booking to its channel's latest day of spend, to show whether a campaign was running."""
    inputs = Inputs.of(spark, data)
    return spend.join_spend_as_of(
        inputs.dated_bookings("account_id"), inputs.current_spend()
    )


def webhook_nested_parse(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Parse webhooks of all event types into typed, nested columns."""
    return events.parse_typed_events(Inputs.of(spark, data).webhooks())


def daily_events_by_source(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Count all webhooks by day, event type and channel."""
    inputs = Inputs.of(spark, data)
    return events.daily_events(inputs.webhooks(), inputs["channel_map"])


def utm_source_by_channel(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Count each channel's bookings by UTM source and medium."""
    return bookings.tags_by_channel(
        Inputs.of(spark, data).bookings("utm_source", "utm_medium")
    )


def top_ad_content(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Return the top three ads by bookings for each account and channel."""
    return bookings.top_ads(
        Inputs.of(spark, data).bookings("account_id", "utm_content")
    )


def booking_lead_time(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute each channel's lead time distribution and how cancellations vary with lead time."""
    return bookings.lead_time_distribution(
        Inputs.of(spark, data).bookings("created_at", "start_at", "canceled")
    )


def booking_slot_heatmap(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Count each channel's calls by weekday and hour in the invitee's time zone."""
    return bookings.slot_heatmap(
        Inputs.of(spark, data).bookings("start_at", "invitee_timezone")
    )


def form_answer_summary(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Summarize booking form answers by channel and question."""
    return bookings.answer_summary(Inputs.of(spark, data).bookings("answers"))


def weekly_booking_outcomes(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Break down each channel's weekly bookings by outcome: rescheduled, canceled, no-show or kept."""
    return bookings.weekly_outcomes(
        Inputs.of(spark, data).dated_bookings("moved", "canceled", "no_show")
    )


def booking_survival(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute each channel's booking survival curve by days since booking, to help schedule reminders."""
    return bookings.survival_curve(
        Inputs.of(spark, data).dated_bookings("start_at", "canceled_at")
    )


def cancellation_reasons(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Summarize cancellations and their notice periods by channel, canceler type and reason."""
    inputs = Inputs.of(spark, data)
    return cancellations.summarize_reasons(
        inputs["raw_webhooks"], inputs["channel_map"]
    )


def campaign_loss_rates(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute each campaign's rate of cancellations and no-shows, flagging rates significantly above the account's."""
    fields = "account_id", "utm_campaign", "moved", "canceled", "no_show"
    return cancellations.campaign_losses(Inputs.of(spark, data).bookings(*fields))


def reschedule_chains(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Trace each booking through any number of reschedules to its original booking."""
    return bookings.trace_reschedule_origins(
        Inputs.of(spark, data).bookings("old_invitee_uri")
    )


def host_weekly_load(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Aggregate each host's meetings, invitees and hours by week."""
    return hosts.weekly_load(
        hosts.get_active_meetings(Inputs.of(spark, data).webhooks())
    )


def host_double_bookings(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Find meetings that overlap another meeting of the same host."""
    return hosts.find_double_bookings(
        hosts.get_active_meetings(Inputs.of(spark, data).webhooks())
    )


def canceled_slot_refills(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute the hours freed by cancellations and the hours refilled by other meetings, per host and week."""
    return hosts.slot_refills(Inputs.of(spark, data).webhooks())


def repeat_booking_cohorts(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Compute weekly retention for cohorts defined by the week and channel of each person's first booking."""
    return people.retention_cohorts(
        Inputs.of(spark, data).dated_bookings("person", "old_invitee_uri")
    )


def invitee_contact_history(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Overwrite and return the SCD Type 2 table of each person's name and time zone."""
    inputs = Inputs.of(spark, data)
    table = inputs.output().table(layout.CONTACT_HISTORY)
    table.replace(
        people.contact_history(
            inputs.dated_bookings("person", "invitee_full_name", "invitee_timezone")
        )
    )
    return table.read()


def invitee_identity_clusters(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Assign each booking to a lead: a cluster of bookings linked by shared emails and phone numbers."""
    return people.resolve_lead_identities(
        Inputs.of(spark, data).bookings("person", "phone_number")
    )


def multi_touch_attribution(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Attribute people to channels using first-touch, last-touch, linear and time-decay models."""
    return attribution.multi_touch(Inputs.of(spark, data).dated_bookings("person"))


def markov_channel_attribution(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Attribute non-canceled calls to channels by their Markov chain removal effect."""
    return attribution.markov_attribution(
        Inputs.of(spark, data).dated_bookings("person", "canceled")
    )


def approx_unique_invitees(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Store a sketch of each channel's daily audience and estimate monthly audiences from the stored table."""
    inputs = Inputs.of(spark, data)
    table = inputs.output().table(layout.DAILY_AUDIENCES)
    table.replace(estimates.daily_audiences(inputs.dated_bookings("person")))
    return estimates.estimate_monthly_audiences(table.read())


def approx_channel_overlap(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Estimate the audience overlap for each pair of channels, to show where ad spend is duplicated."""
    return estimates.estimate_audience_overlap(
        Inputs.of(spark, data).bookings("person")
    )


def approx_lead_time_quantiles(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Estimate the median and tail percentiles of booking lead time by channel."""
    return estimates.estimate_lead_time_quantiles(
        Inputs.of(spark, data).bookings("created_at", "start_at")
    )


def approx_frequent_terms(spark: SparkSession, data: str | Inputs) -> DataFrame:
    """Estimate which search terms account for at least 0.5% of the bookings that have a term."""
    return estimates.estimate_frequent_terms(
        Inputs.of(spark, data).bookings("utm_term")
    )
