SELECT DISTINCT
    company_name, l.subsector, sector_name,
    CASE
        WHEN NOT EXISTS (FROM sector_subsectors s WHERE s.subsector = l.subsector) THEN 'unknown_subsector'
        WHEN sector_name IS NULL THEN 'no_sector'
        WHEN NOT EXISTS (FROM sector_subsectors s WHERE s.subsector = l.subsector AND s.sector = sector_name)
            THEN 'other_sector'
    END AS problem
FROM companies JOIN listings l USING (company_name) LEFT JOIN sector_names n ON n.sector = first_sector
WHERE l.subsector IS NOT NULL AND problem IS NOT NULL
