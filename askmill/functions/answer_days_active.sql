SELECT id, date_sub('day', creation_date, last_activity_date) AS days_active FROM source_answers
