SELECT content AS raw_json, name AS source_file, file_url, length(content) AS file_size_bytes,
    download_timestamp, is_fallback_generated
FROM fetches
WHERE failure IS NULL
