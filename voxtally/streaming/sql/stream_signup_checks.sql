SELECT
    date_trunc('hour', signed_up_at) AS hour_start,
    count(*) AS total_rows,
    count(*) FILTER (null_id) AS null_id_rows,
    count(*) FILTER (bad_email) AS bad_email_rows,
    count(*) FILTER (bad_age) AS bad_age_rows,
    NOT bool_or(null_id OR bad_email OR bad_age) AS passed
FROM checked_signups
GROUP BY hour_start
