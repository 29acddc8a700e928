WITH
listed AS (
    SELECT company_name, try_cast(company_id[6:] AS BIGINT) AS number
    FROM listings
    WHERE regexp_full_match(company_id, 'COMP_[0-9]{1,15}') AND company_name IS NOT NULL
),
registered AS (
    SELECT company_name, min(number) AS number
    FROM (SELECT number, min(company_name) AS company_name FROM listed GROUP BY number)
    GROUP BY company_name
)
SELECT
    company_name,
    printf('COMP_%05d', coalesce(
        number,
        (SELECT coalesce(max(number), 0) FROM listed) + row_number() OVER (PARTITION BY number ORDER BY company_name)
    )) AS company_id,
    coalesce(response_count, 0) AS response_count,
    CASE WHEN number IS NULL THEN 'new' WHEN response_count IS NULL THEN 'dormant' ELSE 'kept' END AS status
FROM registered FULL JOIN companies USING (company_name)
