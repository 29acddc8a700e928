SELECT * EXCLUDE (submitted_at, loaded_at) FROM survey_responses ORDER BY row_no LIMIT 10
