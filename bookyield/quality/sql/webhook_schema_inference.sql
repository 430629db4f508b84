WITH RECURSIVE nodes (field_path, ancestors, value) AS (
    SELECT NULL::VARCHAR, []::VARCHAR[], doc FROM all_webhooks WHERE landed AND doc IS NOT NULL
    UNION ALL
    SELECT if(json_type(n.value) = 'ARRAY', n.field_path || '[]', concat_ws('.', n.field_path, child.key)),
        list_append(n.ancestors, n.field_path), child.value
    FROM (SELECT * FROM nodes WHERE json_type(value) IN ('OBJECT', 'ARRAY')) n, json_each(n.value) child
),
leaves AS (
    SELECT field_path, min(ancestors) AS ancestors,
        coalesce(list(DISTINCT json_type(value)) FILTER (json_type(value) <> 'NULL'), ['VARCHAR']) AS kinds
    FROM nodes
    WHERE field_path IS NOT NULL
    GROUP BY field_path
    HAVING kinds NOT IN (['OBJECT'], ['ARRAY'])
)
SELECT field_path,
    CASE
        WHEN kinds = ['BOOLEAN'] THEN 'boolean'
        WHEN list_has_all(['BIGINT', 'UBIGINT'], kinds) THEN 'bigint'
        WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], kinds) THEN 'double'
        ELSE 'string'
    END AS data_type
FROM leaves
WHERE NOT EXISTS (SELECT 1 FROM leaves above WHERE list_contains(leaves.ancestors, above.field_path))
