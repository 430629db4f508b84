WITH after_february AS (
    SELECT * FROM spend_lines WHERE load_date <= DATE '2025-02-28' AND download_timestamp > '1900-01-01'
),
after_march AS (
    SELECT * FROM after_february
    UNION ALL
    SELECT * FROM spend_lines
    WHERE load_date <= DATE '2025-03-31'
        AND download_timestamp > (SELECT coalesce(max(download_timestamp), '1900-01-01') FROM after_february)
),
after_all AS (
    SELECT * FROM after_march
    UNION ALL
    SELECT * FROM spend_lines
    WHERE download_timestamp > (SELECT coalesce(max(download_timestamp), '1900-01-01') FROM after_march)
)
SELECT spend_date, marketing_channel, daily_spend, source_file, file_url, file_size_bytes, download_timestamp
FROM after_all
