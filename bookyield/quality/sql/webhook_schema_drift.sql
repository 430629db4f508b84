WITH RECURSIVE nodes (source_file, day, field_path, value) AS (
    SELECT source_file, day, NULL::VARCHAR, doc FROM stored_documents
    UNION ALL
    SELECT n.source_file, n.day, concat_ws('.', n.field_path, child.key), child.value
    FROM (SELECT * FROM nodes WHERE json_type(value) = 'OBJECT') n, json_each(n.value) child
)
SELECT field_path,
    CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object'
        WHEN 'ARRAY' THEN 'list'
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null'
        ELSE 'number'
    END AS json_kind,
    count(DISTINCT source_file) AS documents, min(day) AS first_seen, max(day) AS last_seen
FROM nodes
WHERE field_path IS NOT NULL
GROUP BY 1, 2
