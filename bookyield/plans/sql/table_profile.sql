SELECT 'webhook_flat' AS table_name, count(*) AS total_rows, 29 AS total_columns FROM creations
UNION ALL
SELECT 'campaign_spend_flat', count(*), 7 FROM spend_lines
UNION ALL
SELECT 'daily_calls_by_source', count(DISTINCT (meeting_day, marketing_channel)), 3
FROM creations WHERE meeting_day IS NOT NULL AND marketing_channel <> 'other'
UNION ALL
SELECT 'cost_per_booking_by_channel', count(DISTINCT marketing_channel), 4
FROM (SELECT marketing_channel FROM creations UNION SELECT marketing_channel FROM spend_lines)
