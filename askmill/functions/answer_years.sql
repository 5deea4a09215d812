SELECT id, creation_date, year(creation_date) AS creation_year FROM source_answers
