SELECT
    short_name AS column_name,
    count(row_no) AS row_count,
    count(row_no) - count(cell) AS null_count,
    count(*) FILTER (list_contains($missing_tokens, cell)) AS token_count,
    (null_count + token_count) / nullif(row_count, 0) AS missing_share
FROM questions LEFT JOIN answer_cells c ON c.column_name = short_name
GROUP BY short_name
