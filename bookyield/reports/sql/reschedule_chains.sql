WITH RECURSIVE traced (invitee_uri, origin_uri, moves, origin_channel) AS (
    SELECT invitee_uri, invitee_uri, 0, marketing_channel
    FROM unique_bookings b
    WHERE NOT EXISTS (SELECT 1 FROM unique_bookings parent WHERE parent.invitee_uri = b.old_invitee)
    UNION ALL
    SELECT child.invitee_uri, origin_uri, moves + 1, origin_channel
    FROM traced JOIN unique_bookings child ON child.old_invitee = traced.invitee_uri
)
SELECT invitee_uri, origin_uri, moves, origin_channel FROM unique_bookings LEFT JOIN traced USING (invitee_uri)
