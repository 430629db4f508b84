WITH weeks AS (
    SELECT account_id, date_trunc('week', day)::DATE AS week_start, marketing_channel,
        sum(l.bookings)::BIGINT AS bookings, sum(l.spend) AS spend
    FROM ledger l
    GROUP BY 1, 2, 3
    HAVING sum(l.bookings) > 0
)
SELECT w.account_id, w.week_start, w.marketing_channel, w.bookings,
    rank() OVER (PARTITION BY w.account_id, w.week_start ORDER BY w.bookings DESC)::INT AS channel_rank,
    w.spend / w.bookings AS cost_per_booking, w.bookings - coalesce(p.bookings, 0) AS bookings_change
FROM weeks w
LEFT JOIN weeks p
    ON p.account_id = w.account_id AND p.marketing_channel = w.marketing_channel AND p.week_start = w.week_start - 7
