SELECT
    region_name, sector,
    sum(responses)::BIGINT AS count_of_responses,
    count(*) AS company_count,
    sum(nps_total) / sum(responses) AS nps_score,
    avg(company_score) AS cx_score
FROM (
    SELECT
        region_name, sector,
        count(*) AS responses,
        sum(nps_points) AS nps_total,
        CASE WHEN sum(importances) > 0 THEN sum(points) / sum(importances) END AS company_score
    FROM scored JOIN cx_terms USING (row_no)
    WHERE region_name IS NOT NULL
    GROUP BY region_name, sector, company_name
)
GROUP BY region_name, sector
