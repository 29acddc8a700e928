SELECT
    loaded_at::DATE AS load_day,
    count(*) AS loaded_rows,
    count(*) FILTER (company_name IS NULL) AS no_company_rows,
    count(company_name) FILTER (sector IS NULL) AS no_sector_rows,
    count(company_name) FILTER (sector IS NOT NULL) AS scored_rows,
    count(company_name) FILTER (sector IS NOT NULL AND basis = 'default') AS defaulted_nps_rows,
    count(company_name) FILTER (sector IS NOT NULL AND ratings < 8) AS zero_filled_rows,
    count(*) FILTER (loaded_at > submitted_at + INTERVAL 24 HOUR) AS late_rows
FROM responses JOIN (SELECT row_no, count(rating) AS ratings FROM attribute_answers GROUP BY row_no) USING (row_no)
GROUP BY load_day
