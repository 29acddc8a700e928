SELECT
    sector,
    sum(count_of_responses)::BIGINT AS count_of_responses,
    count(*) AS company_count,
    count(overall_cx_score) AS scored_companies,
    avg(overall_cx_score) AS sector_score
FROM company_scores
GROUP BY sector
