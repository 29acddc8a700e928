SELECT company_id, company_name AS comp_inte_with, first_sector AS sect, sector_name
FROM companies LEFT JOIN sector_names ON sector = first_sector
