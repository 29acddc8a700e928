SELECT
    sector,
    (row_number() OVER (
        PARTITION BY sector ORDER BY round(overall_cx_score, 6) DESC, count_of_responses DESC, company_name
    ))::INTEGER AS place,
    company_name, count_of_responses, overall_cx_score, nps_score
FROM company_scores
WHERE count_of_responses >= 10 AND overall_cx_score IS NOT NULL
QUALIFY place <= 10
