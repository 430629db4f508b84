SELECT file_url, day AS spend_date, marketing_channel, account_id, sum(spend) AS spend, download_timestamp
FROM current_lines
GROUP BY ALL
