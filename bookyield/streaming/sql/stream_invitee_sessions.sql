WITH activity AS (
    SELECT person, created_at, event,
        created_at > lag(created_at) OVER (PARTITION BY person ORDER BY created_at) + INTERVAL 30 MINUTE AS after_pause
    FROM stored_documents
    WHERE event IN ('invitee.created', 'invitee.canceled') AND person IS NOT NULL AND created_at IS NOT NULL
)
SELECT person AS email, min(created_at) AS first_at, max(created_at) AS last_at,
    count(*) FILTER (event = 'invitee.created') AS creations,
    count(*) FILTER (event = 'invitee.canceled') AS cancellations
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY person ORDER BY created_at) AS pauses FROM activity)
GROUP BY person, pauses
