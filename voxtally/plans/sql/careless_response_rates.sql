SELECT
    company_name,
    count(*) AS response_count,
    count(*) FILTER (flat) AS flat_rows,
    count(*) FILTER (unranked) AS unranked_rows,
    count(*) FILTER (contradictory) AS contradictory_rows,
    count(*) FILTER (flat OR unranked OR contradictory) / count(*) AS suspect_share
FROM (
    SELECT
        company_name,
        count(rating) = 8 AND count(DISTINCT rating) = 1 AND min(rating) BETWEEN 1 AND 7 AS flat,
        count(importance) = 8 AND count(DISTINCT importance) FILTER (importance IN (1, 2, 3, 4, 5, 6, 7, 8)) < 8
            AS unranked,
        CASE nps_category WHEN 'promoter' THEN number BETWEEN 1 AND 2 WHEN 'detractor' THEN number = 7 END
            AS contradictory
    FROM named JOIN attribute_answers USING (row_no) JOIN answer_cells USING (row_no)
    WHERE kind = 'overall'
    GROUP BY row_no, company_name, nps_category, number
)
GROUP BY company_name
