SELECT coalesce(strftime(arrived_at, '%Y-%m'), 'unknown') AS arrival_month, count(*) AS webhooks,
    count(DISTINCT account_id) AS accounts, sum(strlen(raw_json))::BIGINT AS text_bytes
FROM (SELECT DISTINCT source_file, raw_json, arrived_at, account_id FROM all_webhooks WHERE NOT landed)
GROUP BY 1
