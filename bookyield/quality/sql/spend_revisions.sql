WITH amounts AS (
    SELECT file_url, download_timestamp, day AS spend_date, marketing_channel, sum(spend) AS spend
    FROM (SELECT DISTINCT * FROM valid_lines)
    GROUP BY ALL
),
successions AS (
    SELECT file_url, download_timestamp AS later,
        lag(download_timestamp) OVER (PARTITION BY file_url ORDER BY download_timestamp) AS earlier
    FROM (SELECT DISTINCT file_url, download_timestamp FROM amounts)
    QUALIFY earlier IS NOT NULL
)
SELECT file_url, later AS download_timestamp, spend_date, marketing_channel,
    max(spend) FILTER (a.download_timestamp = earlier) AS old_spend,
    max(spend) FILTER (a.download_timestamp = later) AS new_spend
FROM successions JOIN amounts a USING (file_url)
WHERE a.download_timestamp IN (earlier, later)
GROUP BY file_url, later, spend_date, marketing_channel
HAVING old_spend IS NULL OR new_spend IS NULL OR abs(new_spend - old_spend) > 0.005
