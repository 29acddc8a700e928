SELECT i, count(*) AS row_count, version_count, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM survey_responses
JOIN (
    SELECT i, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (row_no, submitted_at, loaded_at) FROM survey_responses)
    GROUP BY i
) USING (i)
GROUP BY i, version_count
HAVING count(*) > 1
