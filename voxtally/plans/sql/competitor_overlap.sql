WITH counted AS (SELECT *, count(*) OVER (PARTITION BY company_name) AS users FROM mentions)
SELECT
    a.company_name AS company_a, b.company_name AS company_b,
    count(*) AS shared_count,
    a.users AS count_a, b.users AS count_b,
    count(*) / (a.users + b.users - count(*)) AS overlap
FROM counted a JOIN counted b ON a.row_no = b.row_no AND a.company_name < b.company_name
GROUP BY a.company_name, b.company_name, a.users, b.users
HAVING count(*) >= 3
