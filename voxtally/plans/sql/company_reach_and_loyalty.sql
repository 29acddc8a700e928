SELECT
    m.company_name,
    count(*) AS user_count,
    count(*) FILTER (m.company_name = r.company_name) AS main_count,
    count(*) FILTER (companies_named = 1) AS sole_count,
    main_count / user_count AS loyalty
FROM (SELECT *, count(*) OVER (PARTITION BY row_no) AS companies_named FROM mentions) m
JOIN responses r USING (row_no)
GROUP BY m.company_name
