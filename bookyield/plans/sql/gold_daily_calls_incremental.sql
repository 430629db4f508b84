SELECT meeting_day AS booking_date, marketing_channel AS source, count(*) AS bookings_count,
    count(*) FILTER (landed) AS added_bookings
FROM all_webhooks
WHERE event = 'invitee.created' AND meeting_day IS NOT NULL AND marketing_channel <> 'other'
GROUP BY ALL
