SELECT file_url, download_timestamp, 0 AS line_number, if(elements IS NULL, 'unreadable', 'empty') AS reason
FROM all_downloads
WHERE NOT pending AND coalesce(len(elements), 0) = 0
UNION
SELECT file_url, download_timestamp, line_number,
    CASE
        WHEN json_type(line) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN day IS NULL THEN 'bad_date'
        WHEN marketing_channel IS NULL THEN 'no_channel'
        WHEN daily_spend IS NULL THEN 'bad_spend'
    END AS reason
FROM spend_lines
WHERE reason IS NOT NULL
