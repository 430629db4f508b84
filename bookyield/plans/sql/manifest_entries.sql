SELECT run_id, position, name, file_url, last_modified, is_fallback_generated
FROM listed_entries
WHERE name IS NOT NULL
