WITH lines_at_close AS (
    SELECT DISTINCT * FROM valid_lines line
    WHERE download_timestamp = (
        SELECT max(download_timestamp) FROM valid_lines known
        WHERE known.file_url = line.file_url AND known.download_timestamp < (last_day(line.day) + 4)::VARCHAR
    )
),
entries AS (
    SELECT day, marketing_channel, 1 AS booked_now,
        CASE WHEN coalesce(arrived_at, created_at)::DATE <= last_day(day) + 3 THEN 1 END AS booked_at_close
    FROM dated_bookings
    UNION ALL BY NAME SELECT day, marketing_channel, spend AS spent_at_close FROM lines_at_close
    UNION ALL BY NAME SELECT day, marketing_channel, spend AS spent_now FROM current_lines
)
SELECT strftime(day, '%Y-%m') AS month, marketing_channel,
    count(booked_at_close) AS bookings_at_close, sum(spent_at_close) AS spend_at_close,
    sum(spent_at_close) / nullif(count(booked_at_close), 0) AS cost_at_close,
    count(booked_now) AS bookings_now, sum(spent_now) AS spend_now,
    sum(spent_now) / nullif(count(booked_now), 0) AS cost_now
FROM entries
GROUP BY 1, 2
