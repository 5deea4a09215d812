SELECT id, owner_user_id, creation_date, score, year(creation_date) AS slice_year FROM answers
