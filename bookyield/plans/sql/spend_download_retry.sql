SELECT later.content AS raw_json, name AS source_file, file_url, length(later.content) AS file_size_bytes,
    strftime((SELECT max(utc_run_at) FROM runs) + INTERVAL 1 HOUR, '%Y-%m-%dT%H:%M:%S.%f') AS download_timestamp,
    is_fallback_generated, run_id
FROM fetches JOIN spend_files_later later USING (file_url)
WHERE failure <> 'no_name' AND later.http_status < 400 AND later.content IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_url ORDER BY utc_run_at DESC, run_id DESC, position DESC) = 1
