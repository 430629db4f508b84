SELECT marketing_channel, field, count(*) AS bookings, count(*) - count(value) AS null_values,
    count(*) FILTER (trim(value, ' ') = '') AS blank_values,
    count(*) FILTER (trim(value, ' ') <> '') / count(*) AS filled_share
FROM (
    SELECT marketing_channel, doc ->> '$.payload.email' AS email, doc ->> '$.payload.name' AS name,
        doc ->> '$.payload.timezone' AS timezone, phone_number,
        tracking ->> 'utm_campaign' AS utm_campaign, tracking ->> 'utm_source' AS utm_source,
        tracking ->> 'utm_medium' AS utm_medium, tracking ->> 'utm_content' AS utm_content,
        tracking ->> 'utm_term' AS utm_term
    FROM creations
)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (marketing_channel))))
GROUP BY ALL
