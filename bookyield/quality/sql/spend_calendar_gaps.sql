SELECT account_id, marketing_channel, a.day + 1 AS gap_start, min(b.day) - 1 AS gap_end,
    (min(b.day) - a.day - 1)::INT AS missing_days
FROM (SELECT DISTINCT account_id, marketing_channel, day FROM valid_lines) a
JOIN (SELECT DISTINCT account_id, marketing_channel, day FROM valid_lines) b USING (account_id, marketing_channel)
WHERE b.day > a.day
GROUP BY account_id, marketing_channel, a.day
HAVING missing_days > 0
