SELECT meeting_day AS booking_date, marketing_channel AS source, count(*) AS bookings_count
FROM creations
WHERE meeting_day IS NOT NULL AND marketing_channel <> 'other'
GROUP BY ALL
