SELECT
    alias_name, canonical_name,
    count(row_no) AS response_count,
    count(DISTINCT comp_inte_with) AS spelling_count,
    canonical_name IN (SELECT alias_name FROM company_aliases) AS points_at_alias
FROM company_aliases LEFT JOIN interpreted ON typed_name = alias_name
GROUP BY alias_name, canonical_name
