SELECT company_name, sector, count(*) AS count_of_responses, avg(nps_points) AS nps_score
FROM scored JOIN latest_rows USING (row_no)
GROUP BY company_name, sector
