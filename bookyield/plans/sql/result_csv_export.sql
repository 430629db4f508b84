SELECT nullif(source_file, '') AS source_file,
    nullif(doc ->> '$.payload.name', '') AS invitee_full_name,
    nullif(doc ->> '$.payload.email', '') AS invitee_email,
    nullif(phone_number, '') AS phone_number,
    nullif(marketing_channel, '') AS marketing_campaign,
    file_size_bytes
FROM creations
