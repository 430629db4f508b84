WITH
months AS (
    SELECT account_id, marketing_channel, date_trunc('month', day) AS month,
        sum(bookings) AS bookings, coalesce(sum(spend), 0) AS spend
    FROM ledger GROUP BY 1, 2, 3
),
accounts AS (
    SELECT account_id, month, sum(bookings) AS bookings, sum(spend) / sum(bookings) AS cost
    FROM months GROUP BY 1, 2 HAVING sum(bookings) > 0
)
SELECT a.account_id, strftime(a.month, '%Y-%m') AS month, c.marketing_channel,
    b.cost AS account_cost_before, a.cost AS account_cost_now,
    CASE WHEN n.bookings > 0 AND o.bookings > 0
        THEN (n.bookings / a.bookings + o.bookings / b.bookings) / 2 * (n.spend / n.bookings - o.spend / o.bookings)
        ELSE 0 END AS price_effect,
    coalesce(n.spend, 0) / a.bookings - coalesce(o.spend, 0) / b.bookings - price_effect
        - (coalesce(n.bookings, 0) / a.bookings - coalesce(o.bookings, 0) / b.bookings) * (a.cost + b.cost) / 2
        AS mix_effect
FROM accounts a
JOIN accounts b ON b.account_id = a.account_id AND b.month + INTERVAL 1 MONTH = a.month
JOIN (SELECT DISTINCT account_id, marketing_channel FROM months) c ON c.account_id = a.account_id
LEFT JOIN months n ON n.account_id = a.account_id AND n.marketing_channel = c.marketing_channel AND n.month = a.month
LEFT JOIN months o ON o.account_id = a.account_id AND o.marketing_channel = c.marketing_channel AND o.month = b.month
WHERE n.month IS NOT NULL OR o.month IS NOT NULL
