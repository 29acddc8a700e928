SELECT
    sector,
    column_name AS question,
    coalesce(nullif(trim(regexp_replace(upper(replace(cell, 'ß', 'SS')), $gap, ' ', 'g')), ''), 'no answer') AS answer,
    count(*) AS response_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sector, column_name) AS share
FROM scored JOIN answer_cells USING (row_no)
WHERE kind = 'closed'
GROUP BY sector, column_name, answer
