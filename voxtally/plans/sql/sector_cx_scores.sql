SELECT sector, avg(overall_cx_score) AS sector_score FROM company_scores GROUP BY sector
