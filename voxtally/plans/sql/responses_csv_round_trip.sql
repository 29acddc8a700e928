SELECT
    row_no, i,
    list_filter(
        [COLUMNS(r.* EXCLUDE (row_no, i, submitted_at, loaded_at))], lambda c: NOT list_contains($missing_tokens, c)
    )[1]
FROM survey_responses r
