SELECT ['detail', 'month', 'channel', 'total'][grouping(period, channel) + 1] AS level,
    coalesce(period, 'all') AS month, coalesce(channel, 'all') AS marketing_channel,
    coalesce(sum(booked), 0)::BIGINT AS bookings, coalesce(sum(spent), 0) AS spend,
    spend / nullif(bookings, 0) AS cost_per_booking
FROM (
    SELECT strftime(day, '%Y-%m') AS period, marketing_channel AS channel, bookings AS booked, spend AS spent
    FROM ledger
)
GROUP BY CUBE (period, channel)
