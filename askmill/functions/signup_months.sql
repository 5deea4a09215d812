SELECT id, creation_date, date_trunc('month', creation_date)::DATE AS signup_month FROM source_users
