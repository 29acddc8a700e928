SELECT
    company_name, sector,
    count(*) AS count_of_responses,
    count(DISTINCT file_id) AS file_count,
    avg(nps_points) AS nps_score
FROM ingested_named
WHERE sector IS NOT NULL AND file_id IN (SELECT min(file_id) FROM survey_exports GROUP BY csv_text)
GROUP BY company_name, sector
