SELECT output_name, 1 AS written_in_attempt, row_count, measure_sum::DOUBLE AS measure_sum
FROM (
    SELECT 'dictionary' AS output_name, count(*) AS row_count, NULL::DOUBLE AS measure_sum FROM questions
    UNION ALL
    SELECT 'stage_1', count(*), NULL FROM survey_responses
    UNION ALL
    SELECT 'stage_' || unnest([2, 3, 4, 5, 7, 8, 9]), count(*), NULL FROM named
    UNION ALL
    SELECT unnest(['companies', 'stage_15']), count(*), NULL FROM companies
    UNION ALL
    SELECT 'stage_6', count(*), NULL FROM channel_items
    UNION ALL
    SELECT 'stage_10', count(*), sum(mean)
    FROM (
        SELECT avg(number) AS mean FROM named JOIN answer_cells USING (row_no)
        WHERE kind = 'importance'
        GROUP BY company_name, column_name
    )
    UNION ALL
    SELECT 'stage_11', count(*), sum(nps_score) FROM company_scores
    UNION ALL
    SELECT 'stage_12', count(DISTINCT regi), nullif(count(regi), 0) FROM named
    UNION ALL
    SELECT 'stage_13', count(*), sum(overall_cx_score) FROM company_scores
    UNION ALL
    SELECT 'stage_14', count(*), sum(mean)
    FROM (SELECT avg(overall_cx_score) AS mean FROM company_scores GROUP BY sector)
    UNION ALL
    SELECT 'stage_16', count(*), sum(mean)
    FROM (
        SELECT avg(overall_cx_score) AS mean FROM company_scores JOIN assigned_companies USING (company_id)
        WHERE subsector IS NOT NULL
        GROUP BY subsector
    )
)
