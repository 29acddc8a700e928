SELECT
    method, true_label, coalesce(label, 'NEUTRAL') AS predicted_label,
    count(*) AS comment_count,
    count(*) / sum(count(*)) OVER (PARTITION BY method, true_label) AS share_of_true
FROM (
    SELECT
        CASE
            WHEN hand_label IN ('negative', 'LABEL_0') THEN 'NEGATIVE'
            WHEN hand_label IN ('neutral', 'LABEL_1') THEN 'NEUTRAL'
            WHEN hand_label IN ('positive', 'LABEL_2') THEN 'POSITIVE'
        END AS true_label,
        unnest(['model', 'lexicon']) AS method,
        unnest([model_label, lexicon_label]) AS label
    FROM labelled_comments
    LEFT JOIN model_labels m ON m.raw_text = comment_text
    LEFT JOIN lexicon_labels l ON l.raw_text = comment_text
)
WHERE true_label IS NOT NULL
GROUP BY method, true_label, label
