SELECT
    ['sector_subsector', 'sector', 'subsector', 'overall'][grouping(sector, subsector) + 1] AS grain,
    sector, subsector,
    count(*) AS score_rows,
    count(DISTINCT company_name) AS company_count,
    avg(overall_cx_score) AS cx_score
FROM (
    SELECT company_name, sector, coalesce(subsector, 'UNASSIGNED') AS subsector, overall_cx_score
    FROM company_scores LEFT JOIN subsector_by_name USING (company_name)
    WHERE overall_cx_score IS NOT NULL
)
GROUP BY CUBE (sector, subsector)
HAVING count(*) > 0
