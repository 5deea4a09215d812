SELECT tag_name, count(*) AS question_count, min(creation_date) AS first_asked_at,
    max(creation_date) AS last_asked_at,
    first(year(creation_date) ORDER BY in_year DESC, creation_date) AS peak_year,
    max(in_year) AS peak_count,
    count(*) FILTER (year(creation_date) = 2022) / max(in_year) AS final_to_peak
FROM (SELECT *, count(*) OVER (PARTITION BY tag_name, year(creation_date)) AS in_year FROM tagged)
GROUP BY tag_name
