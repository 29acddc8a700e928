SELECT
    company_name, first_sector, top_sector, sector_count, top_count, response_count,
    first_sector IS NOT DISTINCT FROM top_sector AS first_is_top
FROM companies
JOIN (
    SELECT
        company_name, sector AS top_sector, count(*) AS top_count,
        count(*) OVER (PARTITION BY company_name) AS sector_count
    FROM scored
    GROUP BY company_name, sector
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, sector) = 1
) USING (company_name)
WHERE sector_count > 1 OR first_sector IS NULL
