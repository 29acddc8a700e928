SELECT original_name, inferred_type, count(*) AS column_count, sum(value_count)::BIGINT AS value_count
FROM (
    SELECT
        original_name,
        count(cell) AS value_count,
        CASE
            WHEN count(cell) = 0 THEN 'empty'
            WHEN count(cell) = count(try_cast(written AS BIGINT)) FILTER (regexp_full_match(written, '[+-]?[0-9]+'))
                THEN 'bigint'
            WHEN count(cell) = count(*) FILTER (isfinite(try_cast(written AS DOUBLE))) THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM csv_columns
    LEFT JOIN (SELECT file_id, column_no, cell, regexp_extract(cell, $numeral, 1) AS written FROM csv_values)
        USING (file_id, column_no)
    GROUP BY file_id, column_no, original_name
)
GROUP BY original_name, inferred_type
