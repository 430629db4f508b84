-- The relations that the other statements share, parsed from the input tables.
WITH
webhook_texts AS (
    SELECT *, CASE WHEN json_valid(raw_json) AND regexp_matches(raw_json, '^\s*\{') THEN raw_json::JSON END AS doc
    FROM (
        SELECT source_file, raw_json, file_size_bytes, s3_last_modified, account_id, false AS landed
        FROM raw_webhooks
        UNION ALL
        SELECT file_name, content, NULL, NULL, account_id, true FROM webhook_files WHERE content <> ''
    )
),
webhook_fields AS (
    SELECT *,
        doc ->> '$.event' AS event,
        doc ->> '$.payload.uri' AS invitee_uri,
        doc ->> '$.payload.old_invitee' AS old_invitee,
        doc ->> '$.payload.scheduled_event.uri' AS event_uri,
        doc ->> '$.payload.scheduled_event.event_type' AS event_type_uri,
        doc ->> '$.payload.scheduled_event.start_time' AS start_time,
        doc ->> '$.payload.questions_and_answers[0].answer' AS phone_number,
        doc -> '$.payload.tracking' AS tracking,
        nullif(lower(trim(doc ->> '$.payload.email', ' ')), '') AS person,
        CASE WHEN json_type(doc, '$.payload.rescheduled') = 'BOOLEAN'
            THEN (doc ->> '$.payload.rescheduled') = 'true' END AS rescheduled,
        list_transform(
            [doc ->> '$.created_at', doc ->> '$.payload.scheduled_event.start_time',
             doc ->> '$.payload.scheduled_event.end_time', s3_last_modified],
            lambda text: CASE
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
                    THEN try_cast(text AS TIMESTAMP)
                WHEN regexp_full_match(text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
                    THEN try_cast(text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
            END
        ) AS instants
    FROM webhook_texts
),
-- Bronze rows and waiting files, well-formed or not.
all_webhooks AS (
    SELECT * EXCLUDE (instants, marketing_campaign),
        marketing_campaign AS marketing_channel,
        instants[1] AS created_at, instants[2] AS start_at, instants[3] AS end_at, instants[4] AS arrived_at,
        instants[1]::DATE AS day,
        try_cast(regexp_extract(start_time, '^\d{4}-\d\d-\d\d') AS DATE) AS meeting_day
    FROM webhook_fields LEFT JOIN channel_map USING (event_type_uri)
),
stored_documents AS (SELECT * FROM all_webhooks WHERE doc IS NOT NULL AND NOT landed),
creations AS (SELECT * FROM stored_documents WHERE event = 'invitee.created' AND marketing_channel IS NOT NULL),
outcomes AS (
    SELECT invitee_uri,
        count(*) FILTER (event = 'invitee.canceled') > 0 AS canceled,
        count(*) FILTER (event = 'invitee.canceled' AND rescheduled) > 0 AS moved,
        count(*) FILTER (event = 'invitee_no_show.created') > 0 AS no_show
    FROM stored_documents
    GROUP BY invitee_uri
),
unique_bookings AS (
    SELECT * FROM creations JOIN outcomes USING (invitee_uri)
    QUALIFY row_number() OVER (PARTITION BY invitee_uri ORDER BY source_file) = 1
),
dated_bookings AS (SELECT * FROM unique_bookings WHERE created_at IS NOT NULL),
any_page_bookings AS (
    SELECT * FROM stored_documents JOIN outcomes USING (invitee_uri)
    WHERE event = 'invitee.created'
    QUALIFY row_number() OVER (PARTITION BY invitee_uri ORDER BY source_file) = 1
),
host_meetings AS (
    SELECT doc ->> '$.created_by' AS host, event_uri,
        arg_min(start_at, source_file) AS start_at, arg_min(end_at, source_file) AS end_at, count(*) AS invitees
    FROM any_page_bookings b
    WHERE NOT canceled AND (doc ->> '$.created_by') IS NOT NULL AND event_uri IS NOT NULL AND b.start_at < b.end_at
    GROUP BY 1, 2
),
runs AS (
    SELECT *, (run_at::TIMESTAMPTZ AT TIME ZONE 'UTC') AS utc_run_at,
        CASE WHEN http_status < 400 AND json_valid(manifest_json) AND regexp_matches(manifest_json, '^\s*\{')
            THEN manifest_json::JSON END AS manifest
    FROM spend_manifests
),
listed_entries AS (
    SELECT run_id, account_id, utc_run_at, is_fallback_generated, place::INT AS position,
        entry ->> '$.name' AS name,
        coalesce(entry ->> '$.url', base_url || (entry ->> '$.name')) AS file_url,
        entry ->> '$.last_modified' AS last_modified
    FROM (
        SELECT *, unnest(files) AS entry, generate_subscripts(files, 1) AS place
        FROM (
            SELECT run_id, account_id, base_url, utc_run_at, manifest IS NULL AS is_fallback_generated,
                coalesce(
                    manifest -> '$.files[*]',
                    list_transform(range(1, 8), lambda back:
                        json_object('name', 'spend_data_' || (utc_run_at::DATE - back::INT) || '.json'))
                ) AS files
            FROM runs
        )
    )
),
fetches AS (
    SELECT e.*, f.content,
        CASE
            WHEN e.name IS NULL THEN 'no_name'
            WHEN f.file_url IS NULL THEN 'not_found'
            WHEN f.http_status >= 400 THEN 'http_error'
            WHEN f.http_status IS NULL OR f.content IS NULL THEN 'no_response'
        END AS failure,
        strftime(e.utc_run_at, '%Y-%m-%dT%H:%M:%S.%f') AS download_timestamp
    FROM listed_entries e LEFT JOIN spend_files f ON f.file_url = e.file_url
),
-- Bronze downloads and those that the pending runs would add.
all_downloads AS (
    SELECT *,
        CASE WHEN json_valid(raw_json) THEN
            CASE json_type(raw_json) WHEN 'ARRAY' THEN raw_json -> '$[*]' WHEN 'OBJECT' THEN [raw_json::JSON] END
        END AS elements
    FROM (
        SELECT raw_json, source_file, file_url, file_size_bytes, download_timestamp, load_date, account_id,
            false AS pending
        FROM raw_campaign_data
        UNION ALL
        SELECT content, name, file_url, length(content), download_timestamp, NULL, account_id, true
        FROM fetches WHERE failure IS NULL
    )
),
all_spend_lines AS (
    SELECT *,
        line ->> '$.date' AS spend_date,
        line ->> '$.channel' AS marketing_channel,
        CASE WHEN json_type(line, '$.spend') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (line ->> '$.spend')::DOUBLE END AS daily_spend,
        try_cast(regexp_extract(line ->> '$.date', '^\d{4}-\d\d-\d\d$') AS DATE) AS day
    FROM (
        SELECT * EXCLUDE (raw_json, elements), unnest(elements) AS line,
            generate_subscripts(elements, 1)::INT AS line_number
        FROM all_downloads
    )
),
spend_lines AS (SELECT * FROM all_spend_lines WHERE NOT pending),
valid_lines AS (
    SELECT file_url, download_timestamp, line_number, account_id, day, marketing_channel, daily_spend AS spend
    FROM spend_lines
    WHERE day IS NOT NULL AND marketing_channel IS NOT NULL AND daily_spend IS NOT NULL
),
current_lines AS (
    SELECT DISTINCT * FROM valid_lines
    QUALIFY download_timestamp = max(download_timestamp) OVER (PARTITION BY file_url)
),
daily_spend AS (
    SELECT account_id, marketing_channel, day, sum(spend) AS spend, max(spend) > 0 AS paid
    FROM current_lines GROUP BY 1, 2, 3
),
daily_bookings AS (
    SELECT account_id, marketing_channel, day, count(*) AS bookings FROM dated_bookings GROUP BY 1, 2, 3
),
ledger AS (
    SELECT account_id, marketing_channel, day, coalesce(bookings, 0) AS bookings, spend
    FROM daily_bookings FULL JOIN daily_spend USING (account_id, marketing_channel, day)
),
spend_calendar AS (
    SELECT account_id, marketing_channel, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily_spend GROUP BY 1, 2
),
distinct_spend AS (
    SELECT marketing_channel, sum(daily_spend) AS total_spend
    FROM (SELECT DISTINCT spend_date, marketing_channel, daily_spend FROM spend_lines)
    WHERE marketing_channel IS NOT NULL
    GROUP BY 1
)
