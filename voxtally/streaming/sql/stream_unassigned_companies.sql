SELECT
    company_name,
    count(*) AS response_count,
    min(row_no) AS first_row_no,
    min(loaded_at) AS first_loaded_at,
    max(loaded_at) AS last_loaded_at
FROM named LEFT JOIN subsector_by_name USING (company_name)
WHERE subsector IS NULL
GROUP BY company_name
