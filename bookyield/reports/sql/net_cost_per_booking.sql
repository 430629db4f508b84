SELECT marketing_channel, coalesce(booked, 0) AS bookings, coalesce(kept, 0) AS kept_bookings,
    coalesce(persons, 0) AS people, spend, spend / nullif(kept, 0) AS cost_per_kept_booking,
    spend / nullif(persons, 0) AS cost_per_person
FROM (
    SELECT marketing_channel, count(*) AS booked, count(*) FILTER (NOT canceled) AS kept,
        count(DISTINCT person) FILTER (NOT canceled) AS persons
    FROM unique_bookings GROUP BY 1
)
FULL JOIN (SELECT marketing_channel, sum(spend) AS spend FROM current_lines GROUP BY 1) USING (marketing_channel)
