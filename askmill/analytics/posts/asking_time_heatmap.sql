WITH asked AS (
    SELECT id, isodow(creation_date) AS weekday_number, hour(creation_date) AS hour_of_day,
        EXISTS (
            FROM answers a
            WHERE a.parent_id = q.id
                AND a.creation_date BETWEEN q.creation_date AND q.creation_date + INTERVAL 1 HOUR
        ) AS fast
    FROM questions q
)
SELECT weekday_number, hour_of_day, count(id) AS question_count, count(id) FILTER (fast) AS fast_count,
    avg(fast::INTEGER) AS fast_rate
FROM range(1, 8) days (weekday_number)
CROSS JOIN range(24) hours (hour_of_day)
LEFT JOIN asked USING (weekday_number, hour_of_day)
GROUP BY ALL
