SELECT company_id, company_name, sector, overall_cx_score, subsector, nullif(count(subsector), 0) AS listings
FROM company_scores
LEFT JOIN (SELECT company_id, subsector FROM assigned_companies WHERE subsector IS NOT NULL) USING (company_id)
GROUP BY company_id, company_name, sector, overall_cx_score, subsector
