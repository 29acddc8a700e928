SELECT
    row_no, i,
    name AS comp_inte_with,
    printf('COMP_%05d', dense_rank() OVER (ORDER BY name)) AS company_id,
    coalesce(lexicon_label, 'NEUTRAL') AS impr_on_cust_sentiment,
    nps_category
FROM (SELECT *, upper(replace(comp_inte_with, 'ß', 'SS')) AS name FROM named)
LEFT JOIN lexicon_labels ON raw_text = impr_on_cust
