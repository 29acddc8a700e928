SELECT
    output_name,
    row_number() OVER (PARTITION BY output_name ORDER BY name, sector, attribute) AS record_no,
    coalesce(name, sector::VARCHAR) AS first_key,
    IF(name IS NULL, NULL, coalesce(attribute, sector::VARCHAR)) AS second_key,
    measure
FROM (
    SELECT
        'stage_10' AS output_name, company_name AS name, NULL::BIGINT AS sector, column_name AS attribute,
        avg(number) AS measure
    FROM named JOIN answer_cells USING (row_no)
    WHERE kind = 'importance'
    GROUP BY company_name, column_name
    UNION ALL
    SELECT 'stage_11', company_name, sector, NULL, nps_score FROM company_scores
    UNION ALL
    SELECT 'stage_12', regi, NULL, NULL, count(*) FROM named WHERE regi IS NOT NULL GROUP BY regi
    UNION ALL
    SELECT 'stage_13', company_id, sector, NULL, overall_cx_score FROM company_scores
    UNION ALL
    SELECT 'stage_14', NULL, sector, NULL, avg(overall_cx_score) FROM company_scores GROUP BY sector
    UNION ALL
    SELECT 'stage_15', company_name, NULL, NULL, NULL FROM companies
    UNION ALL
    SELECT 'stage_16', subsector, NULL, NULL, avg(overall_cx_score)
    FROM company_scores JOIN assigned_companies USING (company_id)
    WHERE subsector IS NOT NULL
    GROUP BY subsector
)
