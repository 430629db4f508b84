WITH monthly AS (
    SELECT strftime(day, '%Y-%m') AS spend_month, marketing_channel, way, spend
    FROM (
        SELECT day, marketing_channel, spend, 'loaded' AS way FROM valid_lines
        UNION ALL SELECT DISTINCT day, marketing_channel, spend, 'distinct' FROM valid_lines
        UNION ALL SELECT day, marketing_channel, spend, 'current' FROM current_lines
    )
)
SELECT spend_month, marketing_channel, sum(if(way = 'loaded', spend, 0)) AS loaded_spend,
    sum(if(way = 'distinct', spend, 0)) AS distinct_spend, sum(if(way = 'current', spend, 0)) AS current_spend
FROM monthly
GROUP BY ALL
