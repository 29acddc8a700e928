SELECT company_id, company_name AS comp_inte_with, first_sector AS sect FROM companies
