SELECT DISTINCT
    company_name, survey_day,
    count(*) OVER (PARTITION BY company_name, survey_day) AS day_responses,
    count(*) OVER last_week AS week_responses,
    sum(nps_points) OVER last_week / count(*) OVER last_week AS week_nps,
    sum(nps_points) OVER so_far / count(*) OVER so_far AS running_nps
FROM (SELECT company_name, submitted_at::DATE AS survey_day, nps_points FROM named WHERE submitted_at IS NOT NULL)
WINDOW
    so_far AS (PARTITION BY company_name ORDER BY survey_day),
    last_week AS (PARTITION BY company_name ORDER BY survey_day RANGE INTERVAL 6 DAYS PRECEDING)
