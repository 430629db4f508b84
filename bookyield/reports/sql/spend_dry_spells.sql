WITH judged_days AS (
    SELECT *,
        (
            SELECT max(b.day) FROM daily_bookings b
            WHERE b.account_id = l.account_id AND b.marketing_channel = l.marketing_channel AND b.day <= l.day
        ) AS last_booked
    FROM ledger l
    WHERE day <= (SELECT max(b.day) FROM daily_bookings b WHERE b.account_id = l.account_id)
),
rates AS (
    SELECT account_id, marketing_channel, sum(bookings) / sum(spend) FILTER (spend > 0) AS bookings_per_unit
    FROM judged_days WHERE last_booked IS NOT NULL GROUP BY 1, 2
)
SELECT account_id, marketing_channel, min(day) AS first_day, max(day) AS last_day, count(*) AS paid_days,
    sum(d.spend) AS spend, sum(d.spend) * bookings_per_unit AS expected_bookings
FROM judged_days d JOIN rates USING (account_id, marketing_channel)
WHERE last_booked < day AND d.spend > 0
GROUP BY account_id, marketing_channel, last_booked, bookings_per_unit
HAVING exp(-expected_bookings) <= 0.01
