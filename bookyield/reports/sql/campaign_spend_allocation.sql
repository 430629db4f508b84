WITH budgets AS (
    SELECT account_id, marketing_channel, date_trunc('month', day) AS month,
        sum(bookings) AS booked, sum(spend) AS spent
    FROM ledger GROUP BY 1, 2, 3
)
SELECT marketing_channel, coalesce(nullif(lower(trim(tracking ->> 'utm_campaign', ' ')), ''), '(none)') AS campaign,
    count(*) AS bookings, coalesce(sum(spent / booked), 0) AS allocated_spend
FROM (SELECT *, date_trunc('month', day) AS month FROM dated_bookings)
JOIN budgets USING (account_id, marketing_channel, month)
GROUP BY 1, 2
UNION ALL
SELECT marketing_channel, '(unallocated)', 0, sum(spent) FROM budgets WHERE booked = 0 GROUP BY 1
