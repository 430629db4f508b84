SELECT account_id, count(*) AS bronze_rows,
    count(*) FILTER (step = 1) AS malformed_rows, count(*) FILTER (step = 2) AS other_event_rows,
    count(*) FILTER (step = 3) AS unmapped_rows, count(*) FILTER (step = 4) AS undated_rows,
    count(*) FILTER (step = 5) AS gold_rows
FROM (
    SELECT account_id,
        CASE
            WHEN doc IS NULL THEN 1
            WHEN event IS DISTINCT FROM 'invitee.created' THEN 2
            WHEN marketing_channel IS NULL OR marketing_channel = 'other' THEN 3
            WHEN meeting_day IS NULL THEN 4
            ELSE 5
        END AS step
    FROM all_webhooks
    WHERE NOT landed
)
GROUP BY account_id
