SELECT account_id, marketing_channel,
    row_number() OVER (PARTITION BY account_id, marketing_channel ORDER BY count(*) DESC, utm_content)::INT AS ad_rank,
    utm_content, count(*) AS bookings
FROM (SELECT *, lower(trim(tracking ->> 'utm_content', ' ')) AS utm_content FROM unique_bookings)
WHERE utm_content <> ''
GROUP BY account_id, marketing_channel, utm_content
QUALIFY ad_rank <= 3
