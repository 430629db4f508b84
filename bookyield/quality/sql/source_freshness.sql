WITH active_days AS (
    SELECT account_id, 'webhooks' AS source, coalesce(arrived_at, created_at)::DATE AS day FROM stored_documents
    UNION
    SELECT account_id, 'spend', day FROM spend_lines
    WHERE day <= load_date AND marketing_channel IS NOT NULL AND daily_spend IS NOT NULL
),
activity AS (
    SELECT account_id, source, max(day) AS last_day, coalesce(max(pause), 0)::INT AS longest_pause_days
    FROM (
        SELECT *, day - lag(day) OVER (PARTITION BY account_id, source ORDER BY day) - 1 AS pause
        FROM active_days WHERE day IS NOT NULL
    )
    GROUP BY 1, 2
)
SELECT *, silent_days > longest_pause_days AS is_stale
FROM (SELECT *, (max(last_day) OVER (PARTITION BY source) - last_day)::INT AS silent_days FROM activity)
