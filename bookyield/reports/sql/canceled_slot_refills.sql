WITH
meetings AS (
    SELECT doc ->> '$.created_by' AS host, start_at, end_at, canceled
    FROM any_page_bookings
    WHERE host IS NOT NULL AND event_uri IS NOT NULL AND start_at < end_at
    QUALIFY row_number() OVER (PARTITION BY host, event_uri ORDER BY canceled, source_file) = 1
),
pieces AS (
    SELECT host, cut, (epoch_us(lead(cut) OVER (PARTITION BY host ORDER BY cut)) - epoch_us(cut)) / 3.6e9 AS hours
    FROM (SELECT host, start_at AS cut FROM meetings UNION SELECT host, end_at FROM meetings)
),
freed AS (
    SELECT p.host, cut, hours, NOT bool_and(canceled) AS filled
    FROM pieces p JOIN meetings m ON m.host = p.host AND start_at <= cut AND cut < end_at
    GROUP BY 1, 2, 3 HAVING bool_or(canceled)
)
SELECT host, date_trunc('week', cut)::DATE AS week_start, sum(hours) AS freed_hours,
    sum(hours * filled::INT) AS refilled_hours, refilled_hours / freed_hours AS refill_rate
FROM freed
GROUP BY 1, 2
