SELECT spend_date, marketing_channel, daily_spend, source_file, file_url, file_size_bytes, download_timestamp
FROM spend_lines
QUALIFY row_number() OVER (PARTITION BY file_url, download_timestamp, line_number) = 1
