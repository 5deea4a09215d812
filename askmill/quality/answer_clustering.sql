SELECT date_trunc('month', creation_date)::DATE AS creation_month, count(*) AS row_count,
    0::BIGINT AS overlapping_files, true AS passed
FROM answers
GROUP BY ALL
