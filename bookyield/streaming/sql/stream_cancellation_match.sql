SELECT DISTINCT invitee_uri, b.marketing_channel, b.created_at AS booked_at, c.created_at AS canceled_at,
    (epoch_us(c.created_at) - epoch_us(b.created_at)) // 60000000 AS minutes_to_cancel
FROM creations b JOIN stored_documents c USING (invitee_uri)
WHERE c.event = 'invitee.canceled' AND c.created_at BETWEEN b.created_at AND b.created_at + INTERVAL 168 HOUR
