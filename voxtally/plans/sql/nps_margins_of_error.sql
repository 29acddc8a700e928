SELECT
    *,
    CASE
        WHEN count_of_responses < 30 THEN 'too_few'
        WHEN nps_score - margin > sector_nps THEN 'above'
        WHEN nps_score + margin < sector_nps THEN 'below'
        ELSE 'level'
    END AS verdict
FROM (
    SELECT
        company_name, sector,
        count(*) AS count_of_responses,
        avg(nps_points) AS nps_score,
        1.96 * sqrt(var_pop(nps_points) / count(*)) AS margin,
        sum(sum(nps_points)) OVER (PARTITION BY sector) / sum(count(*)) OVER (PARTITION BY sector) AS sector_nps
    FROM scored
    GROUP BY company_name, sector
)
