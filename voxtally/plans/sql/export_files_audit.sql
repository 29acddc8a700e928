SELECT
    file_id,
    CASE WHEN titles IS NULL THEN 'empty' WHEN missing_columns IS NULL THEN 'accepted' ELSE 'rejected' END AS status,
    coalesce(len(titles), 0)::INTEGER AS column_count,
    (SELECT count(*) FROM csv_data d WHERE d.file_id = f.file_id) AS record_count,
    (SELECT count(*) FROM csv_data d WHERE d.file_id = f.file_id AND malformed) AS malformed_count,
    missing_columns,
    CASE WHEN titles IS NOT NULL THEN nullif(min(file_id) OVER (PARTITION BY csv_text), file_id) END AS repeat_of
FROM survey_exports f LEFT JOIN csv_headers USING (file_id) LEFT JOIN rejected_files USING (file_id)
