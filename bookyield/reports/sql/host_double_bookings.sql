SELECT host, m.event_uri, m.start_at, m.end_at, count(*) AS overlapping_meetings
FROM host_meetings m JOIN host_meetings other USING (host)
WHERE other.event_uri <> m.event_uri AND other.start_at < m.end_at AND m.start_at < other.end_at
GROUP BY ALL
