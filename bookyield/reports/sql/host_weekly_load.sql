SELECT host, date_trunc('week', start_at)::DATE AS week_start,
    count(*) AS meetings, sum(m.invitees)::BIGINT AS invitees,
    sum((epoch_us(end_at) - epoch_us(start_at)) / 3.6e9) AS meeting_hours
FROM host_meetings m
GROUP BY 1, 2
