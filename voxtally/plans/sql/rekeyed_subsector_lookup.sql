SELECT company_id, company_name, subsector FROM companies LEFT JOIN subsector_by_name USING (company_name)
