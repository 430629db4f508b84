SELECT invitee_uri, b.marketing_channel, b.day AS booked_on, s.day AS spend_date, s.spend AS day_spend,
    (b.day - s.day)::INT AS days_since_spend
FROM dated_bookings b
ASOF LEFT JOIN (SELECT * FROM daily_spend WHERE paid) s
    ON s.account_id = b.account_id AND s.marketing_channel = b.marketing_channel AND b.day >= s.day
