SELECT
    c.company_name, company_id, listed_id, subsector_by_id, n.subsector AS subsector_by_name,
    CASE
        WHEN n.company_name IS NULL THEN 'unlisted'
        WHEN listed_id = company_id THEN 'same_id'
        WHEN subsector_by_id = n.subsector THEN 'same_subsector'
        ELSE 'misassigned'
    END AS status
FROM companies c
LEFT JOIN subsector_by_name n ON n.company_name = c.company_name
LEFT JOIN (SELECT company_id, min(subsector) AS subsector_by_id FROM listings GROUP BY company_id) USING (company_id)
