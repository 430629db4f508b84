WITH proofs AS (
    SELECT invitee_uri, 'invitee.created' AS missing_event, source_file, account_id
    FROM stored_documents WHERE event IN ('invitee.canceled', 'invitee_no_show.created')
    UNION ALL
    SELECT doc ->> '$.payload.new_invitee', 'invitee.created', source_file, account_id
    FROM stored_documents WHERE event = 'invitee.canceled'
    UNION ALL
    SELECT old_invitee, unnest(['invitee.created', 'invitee.canceled']), source_file, account_id
    FROM stored_documents WHERE event = 'invitee.created'
)
SELECT invitee_uri, missing_event, min(source_file) AS implied_by, arg_min(account_id, source_file) AS account_id
FROM proofs p
WHERE invitee_uri IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stored_documents d WHERE d.invitee_uri = p.invitee_uri AND d.event = p.missing_event)
GROUP BY 1, 2
