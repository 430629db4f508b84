SELECT date_trunc('week', day)::DATE AS week_start, marketing_channel, count(*) AS bookings,
    count(*) FILTER (outcome = 'rescheduled') AS rescheduled, count(*) FILTER (outcome = 'canceled') AS canceled,
    count(*) FILTER (outcome = 'no_show') AS no_shows, count(*) FILTER (outcome = 'kept') AS kept,
    kept / bookings AS kept_rate
FROM (
    SELECT day, marketing_channel,
        CASE WHEN moved THEN 'rescheduled' WHEN canceled THEN 'canceled'
            WHEN no_show THEN 'no_show' ELSE 'kept' END AS outcome
    FROM dated_bookings
)
GROUP BY 1, 2
