SELECT * EXCLUDE (company_id, overall_cx_score) FROM company_scores
