-- The smallest URI spreads from contact to contact until nothing changes.
WITH RECURSIVE contacts AS (
    SELECT invitee_uri, 'email ' || person AS contact FROM unique_bookings WHERE person IS NOT NULL
    UNION ALL
    SELECT invitee_uri, 'phone ' || digits
    FROM (SELECT invitee_uri, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits FROM unique_bookings)
    WHERE length(digits) BETWEEN 7 AND 15
),
links AS (SELECT DISTINCT a.contact AS here, b.contact AS there FROM contacts a JOIN contacts b USING (invitee_uri)),
labels (contact, label) USING KEY (contact) AS (
    SELECT contact, min(invitee_uri) FROM contacts GROUP BY contact
    UNION ALL
    SELECT there, min(labels.label)
    FROM labels JOIN links ON here = labels.contact JOIN recurring.labels known ON known.contact = there
    WHERE labels.label < known.label
    GROUP BY there
)
SELECT *, count(*) OVER (PARTITION BY lead_id) AS lead_bookings
FROM (
    SELECT invitee_uri, coalesce(min(label), invitee_uri) AS lead_id
    FROM unique_bookings LEFT JOIN contacts USING (invitee_uri) LEFT JOIN labels USING (contact)
    GROUP BY invitee_uri
)
