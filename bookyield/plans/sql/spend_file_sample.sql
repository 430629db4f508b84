SELECT source_file, file_size_bytes, length(raw_json)::INT AS json_length, is_fallback_generated
FROM raw_campaign_data
ORDER BY download_timestamp DESC, file_url
LIMIT 5
