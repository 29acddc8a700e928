SELECT
    company_name, sector, attribute,
    weight / sum(weight) OVER company AS weight_share,
    shortfall * 100 / (7 * sum(weight) OVER company) AS points_lost,
    (row_number() OVER (company ORDER BY shortfall DESC, attribute))::INTEGER AS priority
FROM (
    SELECT
        company_name, sector, attribute,
        sum(coalesce(importance, 0)) AS weight,
        sum((7 - coalesce(rating, 0)) * coalesce(importance, 0)) AS shortfall
    FROM scored JOIN attribute_answers USING (row_no)
    GROUP BY company_name, sector, attribute
)
WINDOW company AS (PARTITION BY company_name, sector)
QUALIFY sum(weight) OVER company > 0
