SELECT
    company_id,
    company_name AS comp_inte_with,
    CASE
        WHEN NOT EXISTS (FROM assigned_companies a WHERE a.company_id = s.company_id) THEN 'absent'
        WHEN EXISTS (FROM assigned_companies a WHERE a.company_id = s.company_id AND subsector IS NULL)
            THEN 'null_subsector'
    END AS reason,
    score_rows
FROM (SELECT company_id, company_name, count(*) AS score_rows FROM company_scores GROUP BY ALL) s
WHERE reason IS NOT NULL
