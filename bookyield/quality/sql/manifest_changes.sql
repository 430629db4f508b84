WITH successions AS (
    SELECT run_id, lag(run_id) OVER (PARTITION BY base_url ORDER BY run_at, run_id) AS previous_run_id
    FROM runs
    WHERE json_type(manifest, '$.files') = 'ARRAY'
    QUALIFY previous_run_id IS NOT NULL
),
listed AS (
    SELECT run_id AS listed_in, name, max(last_modified) AS modified
    FROM listed_entries WHERE name IS NOT NULL GROUP BY ALL
)
SELECT run_id, name, previous_run_id,
    CASE
        WHEN earlier.listed_in IS NULL THEN 'added'
        WHEN later.listed_in IS NULL THEN 'removed'
        WHEN earlier.modified <> later.modified THEN 'updated'
    END AS change
FROM (SELECT * FROM successions JOIN listed ON listed_in = previous_run_id) earlier
FULL JOIN (SELECT * FROM successions JOIN listed ON listed_in = run_id) later USING (run_id, previous_run_id, name)
WHERE change IS NOT NULL
