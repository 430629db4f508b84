WITH calls AS (
    SELECT marketing_channel, count(*) AS total_booked_calls
    FROM all_webhooks
    WHERE event = 'invitee.created' AND marketing_channel IS NOT NULL
    GROUP BY 1
),
figures AS (
    SELECT DISTINCT spend_date, marketing_channel, daily_spend
    FROM all_spend_lines
    WHERE marketing_channel IS NOT NULL
        AND (NOT pending
            OR download_timestamp > (SELECT coalesce(max(download_timestamp), '1900-01-01') FROM spend_lines))
)
SELECT *, total_spend / total_booked_calls AS cost_per_booking
FROM calls
FULL JOIN (SELECT marketing_channel, sum(daily_spend) AS total_spend FROM figures GROUP BY 1) USING (marketing_channel)
