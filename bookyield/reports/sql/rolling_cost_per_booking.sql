SELECT c.account_id, c.marketing_channel, c.day, coalesce(sum(spend), 0) AS spend_7d,
    coalesce(sum(bookings), 0)::BIGINT AS bookings_7d, spend_7d / nullif(bookings_7d, 0) AS cost_per_booking_7d
FROM spend_calendar c
LEFT JOIN ledger l
    ON l.account_id = c.account_id AND l.marketing_channel = c.marketing_channel AND l.day BETWEEN c.day - 6 AND c.day
GROUP BY 1, 2, 3
