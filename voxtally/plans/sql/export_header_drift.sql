SELECT file_id, short_name, column_no, original_name, usual_name, usual_files
FROM file_dictionaries
JOIN (
    SELECT short_name, original_name AS usual_name, count(*) AS usual_files
    FROM file_dictionaries
    GROUP BY short_name, original_name
    QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY count(*) DESC, original_name) = 1
) USING (short_name)
WHERE original_name <> usual_name
