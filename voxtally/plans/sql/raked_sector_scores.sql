SELECT
    sector,
    count(*) AS count_of_responses,
    sum(weight) ^ 2 / sum(weight ^ 2) AS effective_responses,
    sum(weight * nps_points) / sum(weight) AS weighted_nps,
    CASE WHEN sum(weight * importances) > 0 THEN sum(weight * points) / sum(weight * importances) END AS weighted_cx
FROM scored JOIN response_weights USING (row_no) JOIN cx_terms USING (row_no)
GROUP BY sector
