SELECT
    company_name, sector, company_id, subsector, count_of_responses, nps_score, overall_cx_score,
    avg(overall_cx_score) OVER (PARTITION BY sector) AS sector_score,
    comment_count, positive_count, negative_count
FROM company_scores
LEFT JOIN subsector_by_name USING (company_name)
JOIN (
    SELECT
        company_name, sector,
        count(comment_text) AS comment_count,
        count(*) FILTER (sentiment = 'POSITIVE') AS positive_count,
        count(*) FILTER (sentiment = 'NEGATIVE') AS negative_count
    FROM scored JOIN sentiments USING (row_no)
    GROUP BY company_name, sector
) USING (company_name, sector)
