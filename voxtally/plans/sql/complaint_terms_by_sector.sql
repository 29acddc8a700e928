SELECT
    sector,
    (row_number() OVER (PARTITION BY sector ORDER BY negative_share DESC, negative_count DESC, term))::INTEGER AS place,
    term, comment_count, negative_count, negative_share
FROM (
    SELECT
        sector, term,
        count(*) AS comment_count,
        count(*) FILTER (sentiment = 'NEGATIVE') AS negative_count,
        negative_count / comment_count AS negative_share
    FROM (
        SELECT sector, sentiment, unnest(list_distinct(words)) AS term
        FROM scored JOIN sentiments USING (row_no) JOIN comment_words ON raw_text = impr_on_cust
    )
    WHERE length(term) >= 4 AND term NOT IN (SELECT word FROM sentiment_lexicon)
    GROUP BY sector, term
)
WHERE negative_count >= 5
QUALIFY place <= 20
