SELECT account_id, campaign, bookings, lost, lost / bookings AS loss_rate,
    sum(lost) OVER account / sum(bookings) OVER account AS account_loss_rate,
    CASE WHEN loss_rate > account_loss_rate THEN least(1, count(*) OVER account
        * pow(account_loss_rate / loss_rate, lost)
        * CASE WHEN lost < bookings THEN pow((1 - account_loss_rate) / (1 - loss_rate), bookings - lost) ELSE 1 END
    ) ELSE 1 END AS chance,
    chance <= 0.05 AS is_weak
FROM (
    SELECT account_id, coalesce(nullif(lower(trim(tracking ->> 'utm_campaign', ' ')), ''), '(none)') AS campaign,
        count(*) AS bookings, count(*) FILTER (canceled OR no_show) AS lost
    FROM unique_bookings WHERE NOT moved GROUP BY 1, 2
)
WINDOW account AS (PARTITION BY account_id)
