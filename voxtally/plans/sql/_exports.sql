-- Views of the delivered CSV files that the statements in this folder share.
-- Record 0 is the header.
csv_records AS (
    SELECT
        file_id, record_no,
        regexp_extract_all(',' || line, ',(' || $cell_pattern || ')', 1) AS written,
        regexp_full_match(written[-1], '"([^"]|"")*') AS unclosed,
        list_transform(written, lambda c: CASE
            WHEN starts_with(c, '"') THEN
                replace(regexp_extract(c, '^"((?:[^"]|"")*)', 1), '""', '"') || regexp_replace(c, '^"([^"]|"")*"?', '')
            ELSE c
        END) AS cells
    FROM (
        SELECT file_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INTEGER AS record_no
        FROM (
            SELECT
                file_id,
                regexp_extract_all(
                    regexp_replace(csv_text, '^\x{FEFF}', ''), $cell_pattern || '(?:,' || $cell_pattern || ')*(?:\n|$)'
                ) AS terminated,
                list_filter(
                    list_transform(terminated, lambda t: regexp_replace(t, '\r?\n$', '')), lambda t: t <> ''
                ) AS lines
            FROM survey_exports
        )
    )
),
csv_headers AS (SELECT file_id, cells AS titles FROM csv_records WHERE record_no = 0 AND NOT unclosed),
csv_columns AS (
    SELECT file_id, generate_subscripts(titles, 1)::INTEGER AS column_no, unnest(titles) AS original_name
    FROM csv_headers
),
csv_data AS (
    SELECT file_id, record_no, cells, unclosed OR len(cells) <> len(titles) AS malformed
    FROM csv_records JOIN csv_headers USING (file_id)
    WHERE record_no > 0
),
csv_values AS (
    SELECT file_id, record_no, column_no, original_name, cells[column_no] AS cell
    FROM csv_data JOIN csv_columns USING (file_id)
    WHERE NOT malformed AND NOT list_contains($missing_tokens, cell)
),
rejected_files AS (
    SELECT file_id, string_agg(short_name, ',' ORDER BY short_name) AS missing_columns
    FROM csv_headers JOIN questions ON required AND NOT list_contains(titles, original_name)
    GROUP BY file_id
),
-- Per accepted record, its cells and their numbers by short name.
ingested AS (
    SELECT file_id, record_no, texts, numbers
    FROM csv_data
    LEFT JOIN (
        SELECT
            file_id, record_no,
            map(list(short_name), list(cell)) AS texts,
            map(list(short_name), list(CASE WHEN isfinite(parsed) THEN parsed END)) AS numbers
        FROM (SELECT v.*, try_cast(regexp_extract(cell, $numeral, 1) AS DOUBLE) AS parsed FROM csv_values v)
        JOIN questions USING (original_name)
        JOIN (SELECT file_id, min(column_no) AS column_no FROM csv_columns GROUP BY file_id, original_name)
            USING (file_id, column_no)
        GROUP BY file_id, record_no
    ) USING (file_id, record_no)
    WHERE NOT malformed AND file_id NOT IN (SELECT file_id FROM rejected_files)
),
ingested_named AS (
    SELECT
        file_id, record_no, numbers,
        coalesce(canonical_name, typed_name) AS company_name,
        CASE WHEN numbers['sect'] = floor(numbers['sect']) THEN try_cast(numbers['sect'] AS BIGINT) END AS sector,
        CASE
            WHEN recommendation = 'promoter' OR score >= 9 THEN 100.0
            WHEN recommendation = 'detractor' OR score < 7 THEN -100.0
            ELSE 0
        END::DOUBLE AS nps_points
    FROM (
        SELECT
            ingested.*,
            trim(regexp_replace(upper(replace(texts['comp_inte_with'], 'ß', 'SS')), $gap, ' ', 'g')) AS typed_name,
            lower(regexp_replace(texts['like_to_reco'], $padding, '', 'g')) AS recommendation,
            try_cast(regexp_extract(recommendation, '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS score
        FROM ingested
    )
    LEFT JOIN company_aliases ON alias_name = typed_name
    WHERE typed_name <> ''
),
-- Each layout's short names, one more column in every step.
abbreviated (titles, names) AS (
    SELECT DISTINCT titles, []::VARCHAR[] FROM csv_headers
    UNION ALL
    SELECT titles, list_append(names, list_filter(attempts, lambda a: NOT list_contains(names, a))[1])
    FROM (
        SELECT
            titles, names,
            list_prepend(
                left(stem, budget),
                list_transform(
                    range(1, len(names) + 1), lambda n: left(stem, greatest(budget - length('_' || n), 1)) || '_' || n
                )
            ) AS attempts
        FROM (
            SELECT
                titles, names,
                titles[len(names) + 1] AS title,
                list_transform(regexp_extract_all(lower(title), '[a-z0-9]+')[:3], lambda run: left(run, 4)) AS starts,
                CASE WHEN len(starts) > 0 THEN array_to_string(starts, '_') ELSE 'col_' || (len(names) + 1) END AS stem,
                least(greatest(length(title) - 1, 1), 18) AS budget
            FROM abbreviated
            WHERE len(names) < len(titles)
        )
    )
),
file_dictionaries AS (
    SELECT file_id, column_no, names[column_no] AS short_name, original_name
    FROM csv_columns JOIN csv_headers USING (file_id) JOIN abbreviated USING (titles)
    WHERE len(names) = len(titles)
)
