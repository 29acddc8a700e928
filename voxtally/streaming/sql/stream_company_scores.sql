SELECT * FROM company_scores
