SELECT company_id, sector, overall_cx_score FROM company_scores
