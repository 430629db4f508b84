SELECT count(*) AS total_files,
    sum(file_size_bytes)::BIGINT AS total_size_bytes,
    sum(file_size_bytes) / 1048576 AS total_size_mb,
    sum(is_fallback_generated::INT)::BIGINT AS fallback_files
FROM raw_campaign_data
