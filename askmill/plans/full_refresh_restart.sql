SELECT table_name, count(id) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(sum(measure), 0)::BIGINT AS measure_sum
FROM unnest(['fact_questions', 'fact_answers', 'dim_users', 'dim_tags']) names (table_name)
LEFT JOIN mart_rows USING (table_name)
GROUP BY ALL
