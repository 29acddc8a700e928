SELECT
    sector, nps_category, sentiment,
    count(*) AS response_count,
    count(*) / sum(count(*)) OVER (PARTITION BY sector, nps_category) AS share
FROM scored JOIN sentiments USING (row_no)
WHERE comment_text IS NOT NULL
GROUP BY sector, nps_category, sentiment
