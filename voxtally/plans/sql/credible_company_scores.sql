WITH
deviations AS (
    SELECT
        company_name, sector,
        importances AS weight,
        points / importances AS response_score,
        sum(points) OVER company / sum(importances) OVER company AS own_score,
        sum(points) OVER whole_sector / sum(importances) OVER whole_sector AS pooled_score
    FROM scored JOIN cx_terms USING (row_no)
    WHERE importances > 0
    WINDOW company AS (PARTITION BY company_name, sector), whole_sector AS (PARTITION BY sector)
),
per_company AS (
    SELECT
        company_name, sector,
        count(*) AS scored_responses,
        any_value(own_score) AS own_score,
        any_value(pooled_score) AS pooled_score,
        sum(weight) AS company_weight,
        sum(weight * (response_score - deviations.own_score) ^ 2) AS inner_spread
    FROM deviations
    GROUP BY company_name, sector
),
variances AS (
    SELECT
        sector,
        sum(inner_spread) / nullif(sum(scored_responses) - count(*), 0) AS variance_within,
        CASE WHEN count(*) > 1 THEN
            (sum(company_weight * (own_score - pooled_score) ^ 2) - (count(*) - 1) * variance_within)
                / (sum(company_weight) - sum(company_weight ^ 2) / sum(company_weight))
        END AS variance_between
    FROM per_company
    GROUP BY sector
)
SELECT
    company_name, sector, scored_responses, own_score, pooled_score,
    CASE
        WHEN variance_between > 1e-9 THEN company_weight / (company_weight + variance_within / variance_between)
        ELSE 0
    END AS credibility,
    pooled_score + credibility * (own_score - pooled_score) AS credible_score
FROM per_company JOIN variances USING (sector)
