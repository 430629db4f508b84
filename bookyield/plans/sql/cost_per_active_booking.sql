SELECT *, total_spend / total_booked_calls AS cost_per_booking
FROM (
    SELECT marketing_channel, count(*) AS total_booked_calls
    FROM creations
    WHERE (doc ->> '$.payload.status') = 'active'
    GROUP BY 1
)
FULL JOIN distinct_spend USING (marketing_channel)
