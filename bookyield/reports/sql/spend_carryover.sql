SELECT account_id, marketing_channel, c.day, sum(if(s.day = c.day, s.spend, 0)) AS spend,
    sum(s.spend * pow(0.5, c.day - s.day)) AS carried_spend
FROM spend_calendar c JOIN daily_spend s USING (account_id, marketing_channel)
WHERE s.day <= c.day
GROUP BY 1, 2, 3
