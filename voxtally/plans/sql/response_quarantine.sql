SELECT row_no, rule_name, i
FROM (
    SELECT row_no, 'no_id' AS rule_name FROM responses WHERE i IS NULL
    UNION
    SELECT row_no, 'repeated_id' FROM responses
    WHERE i IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY i ORDER BY row_no) > 1
    UNION
    SELECT row_no, 'no_company' FROM responses WHERE company_name IS NULL
    UNION
    SELECT row_no, 'unknown_sector' FROM responses ANTI JOIN sector_names USING (sector)
    UNION
    SELECT row_no, CASE kind WHEN 'importance' THEN 'bad_importance' ELSE 'bad_rating' END FROM answer_cells
    WHERE scale_top IS NOT NULL AND cell IS NOT NULL AND (number BETWEEN 1 AND scale_top) IS NOT TRUE
    UNION
    SELECT row_no, 'unmapped_age' FROM responses WHERE ag IS NOT NULL AND age_category IS NULL
)
JOIN survey_responses USING (row_no)
