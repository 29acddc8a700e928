SELECT
    date_trunc('hour', submitted_at) AS hour_start,
    sector,
    count(*) AS count_of_responses,
    count(*) FILTER (loaded_at > submitted_at + INTERVAL 1 HOUR) AS late_count,
    avg(nps_points) AS nps_score
FROM scored
WHERE submitted_at IS NOT NULL
GROUP BY hour_start, sector
