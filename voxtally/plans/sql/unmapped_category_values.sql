SELECT column_name, raw_value, count(*) AS row_count, min(row_no) AS first_row_no
FROM (
    SELECT row_no, 'ag' AS column_name, ag AS raw_value FROM responses WHERE age_category IS NULL
    UNION ALL
    SELECT row_no, 'inco', inco FROM responses WHERE income_category = 'Unknown'
    UNION ALL
    SELECT row_no, 'sect', sect FROM responses ANTI JOIN sector_names USING (sector)
    UNION ALL
    SELECT row_no, 'like_to_reco', like_to_reco FROM responses WHERE basis = 'default'
)
WHERE raw_value IS NOT NULL
GROUP BY column_name, raw_value
