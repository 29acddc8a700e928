SELECT
    company_name, sector, unrated_pairs,
    CASE WHEN all_weights > 0 THEN coalesce(points, 0) / all_weights END AS overall_cx_score,
    CASE WHEN answered_weights > 0 THEN points / answered_weights END AS answered_cx_score
FROM (
    SELECT
        company_name, sector,
        count(importance) FILTER (rating IS NULL) AS unrated_pairs,
        sum(rating / 7 * 100 * importance) AS points,
        sum(importance) AS all_weights,
        sum(importance) FILTER (rating IS NOT NULL) AS answered_weights
    FROM scored JOIN attribute_answers USING (row_no)
    GROUP BY company_name, sector
)
