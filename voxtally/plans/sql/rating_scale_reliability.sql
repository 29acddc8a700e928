WITH
complete AS (
    SELECT row_no, sector, attribute, rating, sum(rating) OVER (PARTITION BY row_no) AS total
    FROM scored JOIN attribute_answers USING (row_no)
    WHERE rating BETWEEN 1 AND 7
    QUALIFY count(*) OVER (PARTITION BY row_no) = 8
)
SELECT
    sector, attribute,
    count(*) AS row_count,
    nullif(corr(rating, total - rating), 'NaN') AS rest_correlation,
    8 / 7 * (1 - sum(var_pop(rating)) OVER items / nullif(var_pop(total), 0)) AS alpha,
    7 / 6 * (1 - (sum(var_pop(rating)) OVER items - var_pop(rating)) / nullif(var_pop(total - rating), 0))
        AS alpha_without
FROM complete
GROUP BY sector, attribute
HAVING count(*) >= 30
WINDOW items AS (PARTITION BY sector)
