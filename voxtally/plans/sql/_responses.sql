-- Views of the responses that the statements in this folder share.
questions (short_name, original_name, kind, required) AS (
    VALUES
        ('i', 'ID', 'code', true),
        ('sect', 'Sector', 'code', true),
        ('over_sati_with', 'Overall Satisfaction with Customer Service in Sector', 'overall', false),
        ('comp_with_whic', 'Companies with Which Business Was Conducted in the Last 12 Months', 'text', false),
        ('comp_inte_with', 'Company Interacted with Most Often', 'text', true),
        ('trus_exte_of', 'Trust (Extent of Satisfaction)', 'rating', true),
        ('prof_exte_of', 'Professionalism (Extent of Satisfaction)', 'rating', true),
        ('bran_bran_outl', 'Branches, Branding & Outlook (Extent of Satisfaction)', 'rating', true),
        ('comp_exte_of', 'Competence (Extent of Satisfaction)', 'rating', true),
        ('ease_of_doin', 'Ease of Doing Business (Extent of Satisfaction)', 'rating', true),
        ('proc_and_proc', 'Processes and Procedures (Extent of Satisfaction)', 'rating', true),
        ('cust_focu_inno', 'Customer-focused Innovations (Extent of Satisfaction)', 'rating', true),
        ('enga_with_cust', 'Engagement with Customers (Extent of Satisfaction)', 'rating', true),
        ('orde_of_impo', 'Order of Importance (OOI) - Trust', 'importance', true),
        ('orde_of_impo_1', 'Order of Importance (OOI) - Professionalism', 'importance', true),
        ('orde_of_impo_2', 'Order of Importance (OOI) - Branches, Branding & Outlook', 'importance', true),
        ('orde_of_impo_3', 'Order of Importance (OOI) - Competence', 'importance', true),
        ('orde_of_impo_4', 'Order of Importance (OOI) - Ease of Doing Business', 'importance', true),
        ('orde_of_impo_5', 'Order of Importance (OOI) - Processes and Procedures', 'importance', true),
        ('orde_of_impo_6', 'Order of Importance (OOI) - Customer-focused Innovations', 'importance', true),
        ('orde_of_impo_7', 'Order of Importance (OOI) - Engagement with Customers', 'importance', true),
        ('impr_on_cust', 'Impressions on Customer Service', 'text', true),
        ('pref_of_serv', 'Preference of Service', 'closed', false),
        ('sati_diss', 'Satisfied/Dissatisfied', 'closed', false),
        ('like_to_reco', 'Likely to Recommend', 'text', true),
        ('mean_of_inte', 'Means of Interaction', 'closed', false),
        ('chan_of_inte', 'Channels of Interaction', 'text', true),
        ('gend', 'Gender', 'closed', false),
        ('ag', 'Age', 'text', true),
        ('regi', 'Region', 'text', true),
        ('high_educ', 'Highest Education', 'closed', false),
        ('inco', 'Income', 'text', true),
        ('nati', 'Nationality', 'closed', false),
        ('awar_of_surv', 'Awareness of Survey', 'closed', false)
),
attributes (attribute, importance_column) AS (
    VALUES
        ('trus_exte_of', 'orde_of_impo'), ('prof_exte_of', 'orde_of_impo_1'),
        ('bran_bran_outl', 'orde_of_impo_2'), ('comp_exte_of', 'orde_of_impo_3'),
        ('ease_of_doin', 'orde_of_impo_4'), ('proc_and_proc', 'orde_of_impo_5'),
        ('cust_focu_inno', 'orde_of_impo_6'), ('enga_with_cust', 'orde_of_impo_7')
),
sector_names (sector, sector_name) AS (
    VALUES
        (1, 'BANKING'), (2, 'TELECOMMUNICATIONS'), (3, 'INSURANCE'), (4, 'HEALTHCARE'), (5, 'TRANSPORTATION'),
        (6, 'POWER'), (7, 'E-COMMERCE'), (8, 'PUBLIC SECTOR'), (9, 'HOSPITALITY'), (632, 'REAL ESTATE'),
        (633, 'EDUCATION'), (634, 'SPORTS/ ENTERTAINMENT')
),
-- One row per response and column.
answer_cells AS (
    SELECT
        row_no, column_name, kind, cell,
        CASE WHEN kind NOT IN ('text', 'closed') THEN try_cast(regexp_extract(cell, $numeral, 1) AS DOUBLE) END
            AS parsed,
        CASE WHEN isfinite(parsed) THEN parsed END AS number,
        CASE kind WHEN 'importance' THEN 8 WHEN 'rating' THEN 7 WHEN 'overall' THEN 7 END AS scale_top
    FROM (SELECT * EXCLUDE (submitted_at, loaded_at) REPLACE (i::VARCHAR AS i) FROM survey_responses)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    JOIN questions ON short_name = column_name
),
-- One row per response and service attribute.
attribute_answers AS (
    SELECT r.row_no, attribute, r.number AS rating, w.number AS importance
    FROM attributes
    JOIN answer_cells r ON r.column_name = attribute
    JOIN answer_cells w ON w.column_name = importance_column AND w.row_no = r.row_no
),
cx_terms AS (
    SELECT
        row_no,
        sum(coalesce(rating, 0) / 7 * 100 * coalesce(importance, 0)) AS points,
        sum(coalesce(importance, 0)) AS importances
    FROM attribute_answers
    GROUP BY row_no
),
-- Every response, with what can be read from the row alone.
interpreted AS (
    SELECT
        r.*,
        nullif(trim(regexp_replace(upper(replace(comp_inte_with, 'ß', 'SS')), $gap, ' ', 'g')), '') AS typed_name,
        try_cast(regexp_extract(sect, $numeral, 1) AS DOUBLE) AS sector_number,
        CASE WHEN sector_number = floor(sector_number) THEN try_cast(sector_number AS BIGINT) END AS sector,
        nullif(regexp_replace(impr_on_cust, $padding, '', 'g'), '') AS comment_text,
        nullif(trim(regexp_replace(upper(replace(regi, 'ß', 'SS')), $gap, ' ', 'g')), '') AS region_name,
        lower(regexp_replace(like_to_reco, $padding, '', 'g')) AS recommendation,
        try_cast(regexp_extract(recommendation, '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS first_number,
        CASE
            WHEN recommendation IN ('promoter', 'passive', 'detractor') THEN 'label'
            WHEN first_number IS NOT NULL THEN 'number'
            ELSE 'default'
        END AS basis,
        CASE WHEN basis <> 'label' THEN coalesce(first_number, 7) END AS score,
        CASE
            WHEN basis = 'label' THEN recommendation
            WHEN score >= 9 THEN 'promoter'
            WHEN score >= 7 THEN 'passive'
            ELSE 'detractor'
        END AS nps_category,
        replace(replace(trim(regexp_replace(ag, $gap, ' ', 'g')), '–', '-'), ' - ', '-') AS age_band,
        replace(trim(regexp_replace(inco, $gap, ' ', 'g')), '–', '-') AS income_band
    FROM survey_responses r
),
responses AS (
    SELECT
        r.*,
        coalesce(canonical_name, typed_name) AS company_name,
        canonical_name IS NOT NULL AS was_aliased,
        CASE nps_category WHEN 'promoter' THEN 100.0 WHEN 'detractor' THEN -100.0 ELSE 0 END::DOUBLE AS nps_points,
        CASE age_band
            WHEN 'Below 18' THEN 'Youth'
            WHEN '18-24' THEN 'Young Adults'
            WHEN '25-29' THEN 'Early Career'
            WHEN '30-34' THEN 'Mid-Level Professionals'
            WHEN '35-39' THEN 'Mid-Career'
            WHEN '40-49' THEN 'Experienced Professionals'
            WHEN '50-59' THEN 'Senior Professionals'
            WHEN '60+' THEN 'Seniors'
        END AS age_category,
        CASE
            WHEN income_band IN ('Unemployed/No Earning As At Now', 'Student/Dependent')
                THEN 'No Income / Not Earning'
            WHEN income_band IN ('N20,000 - N30,000', 'N31,000 - N40,000', 'N41,000 - N60,000')
                THEN 'Low Income'
            WHEN income_band IN ('N60,000 - N79,000', 'N61,000 - N79,000', 'N80,000 - N99,000', 'N100,000 - N150,000')
                THEN 'Lower-Middle Income'
            WHEN income_band IN ('N151,000 - N199,000', 'N200,000 - N300,000', 'N300,000 - N500,000')
                THEN 'Middle-High Income'
            WHEN income_band IN ('N500,000 - N1m', 'Above N1m') THEN 'High Income'
            WHEN income_band = 'Business Person/Income Not Fixed' THEN 'Income not fixed'
            ELSE 'Unknown'
        END AS income_category
    FROM interpreted r
    LEFT JOIN company_aliases ON alias_name = typed_name
),
named AS (SELECT * FROM responses WHERE company_name IS NOT NULL),
scored AS (SELECT * FROM named WHERE sector IS NOT NULL),
companies AS (
    SELECT
        printf('COMP_%05d', row_number() OVER (ORDER BY company_name)) AS company_id,
        company_name,
        arg_min_null(sector, row_no) AS first_sector,
        count(*) AS response_count
    FROM named
    GROUP BY company_name
),
company_scores AS (
    SELECT
        company_name, sector, company_id,
        count(*) AS count_of_responses,
        count(*) FILTER (nps_category = 'promoter') AS count_of_promoters,
        count(*) FILTER (nps_category = 'detractor') AS count_of_detractors,
        count(*) FILTER (nps_category = 'passive') AS count_of_passives,
        avg(nps_points) AS nps_score,
        CASE WHEN sum(importances) > 0 THEN sum(points) / sum(importances) END AS overall_cx_score
    FROM scored JOIN cx_terms USING (row_no) JOIN companies USING (company_name)
    GROUP BY company_name, sector, company_id
),
listings AS (
    SELECT
        company_id, subsector,
        nullif(trim(regexp_replace(upper(replace(company_name, 'ß', 'SS')), $gap, ' ', 'g')), '') AS company_name
    FROM assigned_companies
),
subsector_by_name AS (
    SELECT company_name, min(subsector) AS subsector, min(company_id) AS listed_id FROM listings GROUP BY company_name
),
-- Every distinct comment, hand-labelled ones included, as the model and the lexicon see it.
comment_words AS (
    SELECT raw_text, regexp_extract_all(lower(raw_text), '\pL+') AS words, words[:512] AS model_words
    FROM (SELECT impr_on_cust AS raw_text FROM survey_responses UNION SELECT comment_text FROM labelled_comments)
),
model_labels AS (
    SELECT
        raw_text,
        CASE
            WHEN sum(weight_0) > sum(weight_1) AND sum(weight_0) > sum(weight_2) THEN 'NEGATIVE'
            WHEN sum(weight_2) > sum(weight_1) AND sum(weight_2) > sum(weight_0) THEN 'POSITIVE'
        END AS model_label
    FROM (
        SELECT raw_text, unnest(model_words) AS feature FROM comment_words
        UNION ALL
        SELECT raw_text, unnest(model_words) || ' ' || unnest(model_words[2:]) FROM comment_words
    )
    JOIN sentiment_weights USING (feature)
    GROUP BY raw_text
),
lexicon_labels AS (
    SELECT
        raw_text,
        count(*) AS matched_words,
        avg(polarity) / 100 AS mean_polarity,
        CASE sign(sum(polarity)) WHEN 1 THEN 'POSITIVE' WHEN -1 THEN 'NEGATIVE' END AS lexicon_label
    FROM (SELECT raw_text, unnest(words) AS word FROM comment_words)
    JOIN sentiment_lexicon USING (word)
    GROUP BY raw_text
),
sentiments AS (
    SELECT row_no, coalesce(model_label, 'NEUTRAL') AS sentiment
    FROM survey_responses LEFT JOIN model_labels ON raw_text = impr_on_cust
),
channel_items AS (
    SELECT row_no, i, regexp_replace(item, $padding, '', 'g') AS channel
    FROM (SELECT row_no, i, unnest(string_split(chan_of_inte, ',')) AS item FROM named)
    WHERE channel <> ''
),
latest_rows AS (
    SELECT row_no FROM survey_responses
    QUALIFY i IS NULL OR row_number() OVER (PARTITION BY i ORDER BY submitted_at DESC NULLS LAST, row_no DESC) = 1
),
checked_signups AS (
    SELECT
        signed_up_at,
        user_id IS NULL AS null_id,
        NOT coalesce(regexp_full_match(address, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'), false)
            AS bad_email,
        NOT coalesce(years BETWEEN 0 AND 120, false) AS bad_age
    FROM (
        SELECT DISTINCT
            user_id, signed_up_at,
            nullif(lower(regexp_replace(email, $padding, '', 'g')), '') AS address,
            CASE WHEN number = floor(number) THEN try_cast(number AS BIGINT) END AS years
        FROM (SELECT *, try_cast(regexp_extract(age, $numeral, 1) AS DOUBLE) AS number FROM user_signups)
    )
)
