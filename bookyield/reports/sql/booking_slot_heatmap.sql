SELECT marketing_channel, isodow(clock)::INT AS local_weekday, hour(clock)::INT AS local_hour, count(*) AS bookings
FROM (
    SELECT marketing_channel, (start_at AT TIME ZONE 'UTC') AT TIME ZONE coalesce(zones.name, 'UTC') AS clock
    FROM unique_bookings LEFT JOIN pg_timezone_names() zones ON zones.name = (doc ->> '$.payload.timezone')
    WHERE start_at IS NOT NULL
)
GROUP BY ALL
