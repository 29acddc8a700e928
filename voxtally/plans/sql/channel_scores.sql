SELECT
    sector, channel,
    count(*) AS count_of_responses,
    count(*) / (SELECT count(*) FROM scored everyone WHERE everyone.sector = s.sector) AS reach,
    avg(nps_points) AS nps_score,
    CASE WHEN sum(importances) > 0 THEN sum(points) / sum(importances) END AS cx_score
FROM scored s
JOIN cx_terms USING (row_no)
JOIN (
    SELECT DISTINCT row_no, regexp_replace(upper(replace(channel, 'ß', 'SS')), $gap, ' ', 'g') AS channel
    FROM channel_items
) USING (row_no)
GROUP BY sector, channel
