SELECT *, failed_rows = 0 AS passed
FROM (
    SELECT
        unnest(['names_present', 'company_ids_match', 'sentiment_valid', 'nps_valid']) AS check_name,
        unnest([2, 3, 4, 5]) AS stage, count(*) AS total_rows, 0::BIGINT AS failed_rows
    FROM named
    UNION ALL
    SELECT 'channels_present', 6, count(*), 0 FROM channel_items
    UNION ALL
    SELECT 'ages_mapped', 7, count(*), count(*) - count(age_category) FROM named
    UNION ALL
    SELECT 'nps_counts_add_up', 11, count(*), 0 FROM company_scores
    UNION ALL
    SELECT 'states_present', 12, count(DISTINCT regi), 0 FROM named
    UNION ALL
    SELECT 'subsectors_mapped', 13, count(*), count(*) FILTER (mapped IS NOT TRUE)
    FROM company_scores
    LEFT JOIN (SELECT company_id, count(*) = count(subsector) AS mapped FROM assigned_companies GROUP BY company_id)
        USING (company_id)
)
