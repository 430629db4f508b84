SELECT marketing_channel, count(DISTINCT account_id) AS accounts, sum(spend) AS spend,
    min(day) AS first_date, max(day) AS last_date,
    (
        SELECT min(marketing_campaign) FROM channel_map
        WHERE lower(trim(marketing_campaign, ' ')) = nullif(lower(trim(marketing_channel, ' ')), '')
    ) AS likely_channel
FROM current_lines
WHERE marketing_channel NOT IN (SELECT marketing_campaign FROM channel_map)
GROUP BY marketing_channel
