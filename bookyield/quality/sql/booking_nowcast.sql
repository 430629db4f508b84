WITH
timed AS (
    SELECT marketing_channel, day, arrived_at::DATE - day AS delay, max(arrived_at::DATE) OVER () - day AS age
    FROM dated_bookings
),
steps AS (
    SELECT step, count(*) FILTER (delay < step) / count(*) AS sooner
    FROM generate_series(1, 30) delays(step) JOIN timed ON delay >= 0 AND step BETWEEN delay AND age
    GROUP BY step
),
days AS (
    SELECT marketing_channel, day, count(*) AS bookings,
        coalesce((SELECT product(sooner) FROM steps WHERE step > age), 1) AS completeness
    FROM timed GROUP BY marketing_channel, day, age
)
SELECT *, bookings / nullif(completeness, 0) AS expected_bookings FROM days
