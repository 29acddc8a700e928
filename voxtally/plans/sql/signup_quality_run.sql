SELECT *, failed_rows = 0 AS passed
FROM (
    SELECT
        unnest(['no_null_user_ids', 'emails_are_valid', 'age_values']) AS check_name,
        unnest(['ERROR', 'WARN', 'WARN']) AS severity,
        count(*) AS total_rows,
        unnest([count(*) FILTER (null_id), count(*) FILTER (bad_email), count(*) FILTER (bad_age)]) AS failed_rows
    FROM checked_signups
)
