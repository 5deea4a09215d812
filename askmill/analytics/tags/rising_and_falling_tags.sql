WITH totals AS (
    SELECT greatest(count(*) FILTER (year(creation_date) BETWEEN 2017 AND 2019), 1) AS early,
        greatest(count(*) FILTER (year(creation_date) >= 2020), 1) AS late
    FROM questions
),
counts AS (
    SELECT tag_name, count(*) FILTER (year(creation_date) BETWEEN 2017 AND 2019) AS early_count,
        count(*) FILTER (year(creation_date) >= 2020) AS late_count
    FROM tagged
    GROUP BY tag_name
),
changes AS (
    SELECT *, late_count::HUGEINT * early - early_count::HUGEINT * late AS gain FROM counts, totals
)
SELECT CASE WHEN gain > 0 THEN 'rising' ELSE 'falling' END AS direction,
    row_number() OVER (PARTITION BY gain > 0 ORDER BY abs(gain) DESC, tag_name) AS list_position,
    tag_name, early_count, late_count, late_count / late - early_count / early AS share_change
FROM changes
WHERE gain <> 0
QUALIFY list_position <= 25
