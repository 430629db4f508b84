SELECT marketing_channel,
    CASE
        WHEN wait IS NULL THEN 'unknown'
        WHEN wait < 0 THEN 'past'
        WHEN wait < 24 THEN 'under_1d'
        WHEN wait < 72 THEN 'under_3d'
        WHEN wait < 168 THEN 'under_7d'
        ELSE '7d_or_more'
    END AS lead_band,
    count(*) AS bookings, avg(wait) AS mean_lead_hours, avg(canceled::INT) AS cancel_rate
FROM (SELECT *, (epoch_us(start_at) - epoch_us(created_at)) / 3.6e9 AS wait FROM unique_bookings)
GROUP BY 1, 2
