SELECT
    company_name, sector,
    printf('COMP_%05d', dense_rank() OVER (ORDER BY company_name)) AS company_id,
    count(*) AS count_of_responses,
    avg(nps_points) AS nps_score,
    CASE WHEN sum(importances) > 0 THEN sum(points) / sum(importances) END AS overall_cx_score
FROM ingested_named
JOIN (
    SELECT
        file_id, record_no,
        sum(coalesce(numbers[attribute] / 7 * 100 * numbers[importance_column], 0)) AS points,
        sum(coalesce(numbers[importance_column], 0)) AS importances
    FROM ingested, attributes
    GROUP BY file_id, record_no
) USING (file_id, record_no)
GROUP BY company_name, sector
QUALIFY sector IS NOT NULL
