WITH answers AS (
    SELECT marketing_channel, entry ->> 'question' AS question,
        nullif(lower(trim(entry ->> 'answer', ' ')), '') AS answer
    FROM (SELECT marketing_channel, unnest(doc -> '$.payload.questions_and_answers[*]') AS entry FROM unique_bookings)
    WHERE question IS NOT NULL
),
commonest AS (
    SELECT marketing_channel, question, answer AS top_answer, count(*) AS times
    FROM answers
    WHERE answer IS NOT NULL
    GROUP BY marketing_channel, question, answer
    QUALIFY row_number() OVER (PARTITION BY marketing_channel, question ORDER BY count(*) DESC, answer) = 1
)
SELECT marketing_channel, question, count(*) AS asked, count(answer) AS answered,
    count(DISTINCT answer) AS distinct_answers, top_answer, coalesce(times, 0) AS top_answer_count
FROM answers LEFT JOIN commonest USING (marketing_channel, question)
GROUP BY ALL
