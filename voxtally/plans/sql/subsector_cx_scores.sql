SELECT subsector, avg(overall_cx_score) AS cx_score
FROM company_scores JOIN assigned_companies USING (company_id)
WHERE subsector IS NOT NULL
GROUP BY subsector
