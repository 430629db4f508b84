WITH cancellations AS (
    SELECT invitee_uri, min(day) AS cancel_day FROM stored_documents WHERE event = 'invitee.canceled' GROUP BY 1
),
watched AS (
    SELECT marketing_channel,
        coalesce(cancel_day <= until, false) AS lost,
        greatest(if(lost, cancel_day, until) - day, 0)::INT AS days
    FROM (SELECT *, least(start_at::DATE, max(day) OVER ()) AS until FROM dated_bookings)
    LEFT JOIN cancellations USING (invitee_uri)
),
steps AS (
    SELECT marketing_channel, d.days AS days_after_booking, count(*) AS at_risk,
        count(*) FILTER (w.lost AND w.days = d.days) AS canceled
    FROM (SELECT DISTINCT marketing_channel, days FROM watched) d JOIN watched w USING (marketing_channel)
    WHERE w.days >= d.days
    GROUP BY 1, 2
)
SELECT *,
    product(1 - canceled / at_risk) OVER (PARTITION BY marketing_channel ORDER BY days_after_booking) AS standing_share
FROM steps
