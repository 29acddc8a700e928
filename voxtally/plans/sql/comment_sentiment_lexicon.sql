SELECT
    row_no,
    coalesce(matched_words, 0) AS matched_words,
    coalesce(mean_polarity, 0) AS polarity,
    coalesce(lexicon_label, 'NEUTRAL') AS impr_on_cust_sentiment
FROM survey_responses LEFT JOIN lexicon_labels ON raw_text = impr_on_cust
