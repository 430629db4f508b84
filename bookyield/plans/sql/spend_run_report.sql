SELECT *, loaded_files / nullif(listed_files, 0) AS success_ratio,
    CASE
        WHEN listed_files = 0 THEN 'no_files'
        WHEN loaded_files = 0 THEN 'all_failed'
        WHEN loaded_files < listed_files THEN 'partial'
        ELSE 'complete'
    END AS outcome
FROM (
    SELECT run_id, manifest IS NULL AS used_fallback, count(position) AS listed_files,
        count(position) FILTER (failure IS NULL) AS loaded_files
    FROM runs LEFT JOIN fetches USING (run_id)
    GROUP BY 1, 2
)
