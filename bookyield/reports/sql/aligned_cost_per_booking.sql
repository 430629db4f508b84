WITH periods AS (
    SELECT marketing_channel, greatest(b.since, s.since) AS period_start, least(b.until, s.until) AS period_end
    FROM (SELECT marketing_channel, min(day) AS since, max(day) AS until FROM daily_bookings GROUP BY 1) b
    JOIN (SELECT marketing_channel, min(day) AS since, max(day) AS until FROM daily_spend GROUP BY 1) s
        USING (marketing_channel)
)
SELECT marketing_channel, period_start, period_end, sum(l.bookings)::BIGINT AS bookings,
    coalesce(sum(l.spend), 0) AS spend, coalesce(sum(l.spend), 0) / nullif(sum(l.bookings), 0) AS cost_per_booking
FROM periods JOIN ledger l USING (marketing_channel)
WHERE day BETWEEN period_start AND period_end
GROUP BY 1, 2, 3
