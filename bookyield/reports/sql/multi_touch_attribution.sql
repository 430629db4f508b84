WITH touches AS (
    SELECT person, marketing_channel,
        row_number() OVER (PARTITION BY person ORDER BY created_at, invitee_uri) AS place,
        count(*) OVER (PARTITION BY person) AS places,
        pow(0.5, (max(epoch_us(created_at)) OVER (PARTITION BY person) - epoch_us(created_at)) / 6.048e11) AS weight
    FROM dated_bookings
    WHERE person IS NOT NULL
)
SELECT marketing_channel, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = places) AS last_touch,
    sum(1 / places) AS linear_credit, sum(weight / weights) AS decay_credit
FROM (SELECT *, sum(weight) OVER (PARTITION BY person) AS weights FROM touches)
GROUP BY marketing_channel
