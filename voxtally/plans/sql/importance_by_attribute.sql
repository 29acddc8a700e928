SELECT company_name AS comp_inte_with, column_name AS attribute, avg(number) AS average_score
FROM named JOIN answer_cells USING (row_no)
WHERE kind = 'importance'
GROUP BY company_name, column_name
