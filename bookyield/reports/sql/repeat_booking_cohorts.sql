WITH visits AS (
    SELECT person, date_trunc('week', day)::DATE AS week,
        first_value(date_trunc('week', day)::DATE) OVER history AS cohort_week,
        first_value(marketing_channel) OVER history AS first_channel
    FROM dated_bookings
    WHERE person IS NOT NULL AND old_invitee IS NULL
    WINDOW history AS (PARTITION BY person ORDER BY created_at, invitee_uri)
)
SELECT cohort_week, first_channel, ((week - cohort_week) // 7)::INT AS weeks_later, count(DISTINCT person) AS people,
    people / max(cohort_size) AS cohort_share
FROM visits
JOIN (SELECT cohort_week, first_channel, count(DISTINCT person) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_week, first_channel)
GROUP BY 1, 2, 3
