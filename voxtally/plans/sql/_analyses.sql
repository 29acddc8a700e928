-- Brute-force versions of the pairing and weighting that the statements in this folder share.
mentions AS (
    SELECT DISTINCT row_no, coalesce(canonical_name, typed_name) AS company_name
    FROM (
        SELECT row_no, trim(regexp_replace(upper(replace(item, 'ß', 'SS')), $gap, ' ', 'g')) AS typed_name
        FROM (
            SELECT row_no, comp_inte_with AS item FROM survey_responses
            UNION ALL
            SELECT row_no, unnest(string_split(comp_with_whic, ';')) FROM survey_responses
        )
    )
    LEFT JOIN company_aliases ON alias_name = typed_name
    WHERE typed_name <> ''
),
-- DuckDB counts edits in bytes, so each pair is first rewritten in single-byte characters.
near_pairs AS (
    SELECT
        name_a, name_b,
        levenshtein(translate(name_a, used, bytes), translate(name_b, used, bytes))::INTEGER AS distance,
        responses_a, responses_b
    FROM (
        SELECT
            a.company_name AS name_a, b.company_name AS name_b,
            a.response_count AS responses_a, b.response_count AS responses_b,
            array_to_string(list_sort(list_distinct(regexp_extract_all(name_a || name_b, '(?s).'))), '') AS used,
            array_to_string(list_transform(range(1, 128), lambda code: chr(code::INTEGER)), '') AS bytes
        FROM companies a JOIN companies b ON a.company_name < b.company_name
        WHERE CASE
            WHEN least(length(name_a), length(name_b)) >= 10 AND abs(length(name_a) - length(name_b)) <= 2
                THEN levenshtein(name_a, name_b) <= 8
        END
        OFFSET 0
    )
    WHERE distance <= 2
),
weighted_sample AS (
    SELECT row_no, age_category, region_name
    FROM named
    WHERE age_category IN (SELECT category FROM population_margins WHERE margin_of = 'age' AND people > 0)
        AND region_name IN (SELECT category FROM population_margins WHERE margin_of = 'region' AND people > 0)
),
targets AS (
    SELECT
        category,
        (SELECT count(*) FROM weighted_sample) * (people / sum(people) OVER (PARTITION BY margin_of)) AS target
    FROM population_margins
    WHERE category IN (SELECT age_category FROM weighted_sample UNION SELECT region_name FROM weighted_sample)
),
-- Even steps rescale by age and odd steps by region.
raking (step, age_category, region_name, size, weight) AS (
    SELECT 0, age_category, region_name, count(*), 1::DOUBLE FROM weighted_sample GROUP BY age_category, region_name
    UNION ALL
    SELECT step + 1, age_category, region_name, size, weight * target / sum(weight * size) OVER (PARTITION BY category)
    FROM raking JOIN targets ON category = CASE WHEN step % 2 = 0 THEN age_category ELSE region_name END
    WHERE step < 40
),
response_weights AS (
    SELECT row_no, age_category, region_name, weight
    FROM weighted_sample JOIN raking USING (age_category, region_name)
    WHERE step = 40
)
