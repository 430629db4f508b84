SELECT day AS event_date, count(*) AS files, count(*) FILTER (seconds > 3600) AS late_files,
    quantile_cont(seconds, 0.5) AS median_lag_seconds, quantile_cont(seconds, 0.99) AS p99_lag_seconds,
    max(seconds) AS max_lag_seconds
FROM (
    SELECT DISTINCT source_file, day, (epoch_us(arrived_at) - epoch_us(created_at)) / 1e6 AS seconds
    FROM stored_documents
)
WHERE seconds IS NOT NULL
GROUP BY day
