SELECT file_url, if(stamp IS NULL, 'new', 'changed') AS change, stamp AS last_download_timestamp,
    length(content) AS content_length
FROM spend_files
LEFT JOIN (
    SELECT file_url, max(download_timestamp) AS stamp, arg_max(raw_json, download_timestamp) AS stored
    FROM raw_campaign_data GROUP BY file_url
) USING (file_url)
WHERE http_status < 400 AND content IS NOT NULL AND content IS DISTINCT FROM stored
