SELECT
    coalesce(age, 'ALL') AS age_category,
    coalesce(income, 'ALL') AS income_category,
    coalesce(stated_gender, 'ALL') AS gender,
    count(*) AS count_of_responses,
    avg(nps_points) AS nps_score
FROM (
    SELECT
        coalesce(age_category, 'Unknown') AS age,
        income_category AS income,
        coalesce(nullif(lower(regexp_replace(gend, $padding, '', 'g')), ''), 'unknown') AS stated_gender,
        nps_points
    FROM named
)
GROUP BY CUBE (age, income, stated_gender)
HAVING count(*) > 0
