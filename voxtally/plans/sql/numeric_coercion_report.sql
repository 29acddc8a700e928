SELECT
    short_name AS column_name,
    count(row_no) - count(cell) AS null_count,
    count(number) AS number_count,
    count(cell) - count(number) AS rejected_count,
    count(*) FILTER (number NOT BETWEEN 1 AND scale_top) AS off_scale_count,
    avg(number) AS mean_value
FROM questions q LEFT JOIN answer_cells c ON c.column_name = short_name
WHERE q.kind IN ('overall', 'rating', 'importance')
GROUP BY short_name
