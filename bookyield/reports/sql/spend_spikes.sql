WITH days AS (SELECT account_id, marketing_channel, day, round(spend, 2) AS spend FROM daily_spend)
SELECT account_id, marketing_channel, d.day AS spend_date, d.spend, median(e.spend) AS usual_spend,
    d.spend / usual_spend AS spike_ratio
FROM days d JOIN days e USING (account_id, marketing_channel)
WHERE e.day BETWEEN d.day - 14 AND d.day - 1
GROUP BY account_id, marketing_channel, d.day, d.spend
HAVING count(*) >= 7 AND usual_spend > 0 AND d.spend - 3 * usual_spend > 0.001
