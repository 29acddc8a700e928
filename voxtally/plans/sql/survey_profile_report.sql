SELECT
    short_name AS column_name,
    count(row_no) AS row_count,
    CASE WHEN q.kind IN ('text', 'closed') THEN count(cell) ELSE count(number) END AS value_count,
    CASE WHEN q.kind IN ('text', 'closed') THEN count(DISTINCT cell) END AS distinct_count,
    any_value(top_value) AS top_value,
    any_value(top_count) AS top_count,
    avg(number) AS mean,
    stddev_samp(number) AS std,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS q1,
    quantile_cont(number, 0.5) AS median,
    quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value
FROM questions q
LEFT JOIN answer_cells c ON c.column_name = short_name
LEFT JOIN (
    SELECT column_name AS short_name, cell AS top_value, count(*) AS top_count
    FROM answer_cells
    WHERE kind IN ('text', 'closed') AND cell IS NOT NULL
    GROUP BY column_name, cell
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, cell) = 1
) USING (short_name)
GROUP BY short_name, q.kind
