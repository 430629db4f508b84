WITH sightings AS (
    SELECT person AS email, created_at, doc ->> '$.payload.name' AS full_name, doc ->> '$.payload.timezone' AS timezone
    FROM dated_bookings
    WHERE person IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person, created_at ORDER BY invitee_uri DESC) = 1
),
changes AS (
    SELECT * FROM sightings
    WINDOW seen AS (PARTITION BY email ORDER BY created_at)
    QUALIFY row_number() OVER seen = 1
        OR full_name IS DISTINCT FROM lag(full_name) OVER seen
        OR timezone IS DISTINCT FROM lag(timezone) OVER seen
)
SELECT email, (row_number() OVER history)::INT AS version, full_name, timezone, created_at AS valid_from,
    lead(created_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY email ORDER BY created_at)
