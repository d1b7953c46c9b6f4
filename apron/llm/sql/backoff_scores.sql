WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positions AS (
    SELECT doc_id, unnest(words) AS w3, generate_subscripts(words, 1) AS place FROM split
), trigrams AS (
    SELECT doc_id, place, lag(w3, 2) OVER in_text AS w1, lag(w3) OVER in_text AS w2, w3
    FROM positions
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), counted_elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS c0,
        count(*) OVER (PARTITION BY w3) - count(*) OVER (PARTITION BY w3, doc_id) AS c1,
        count(w2) OVER (PARTITION BY w2, w3) - count(w2) OVER (PARTITION BY w2, w3, doc_id) AS c2,
        count(w1) OVER (PARTITION BY w1, w2, w3)
            - count(w1) OVER (PARTITION BY w1, w2, w3, doc_id) AS c3
    FROM trigrams
), scored AS (
    SELECT doc_id, c1 = 0 AS unseen,
        least(place, 3) - (c1 > 0)::INT - (c2 > 0)::INT - (c3 > 0)::INT AS backoffs,
        CASE
            WHEN c3 > 0 THEN c3 / lag(c2) OVER in_text
            WHEN c2 > 0 THEN c2 / lag(c1) OVER in_text
            WHEN c1 > 0 THEN c1 / c0
            ELSE 1 / (c0 + 1)
        END AS ratio
    FROM counted_elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id,
    count(ratio) AS n_words,
    coalesce(sum(backoffs), 0)::BIGINT AS n_backoffs,
    count(*) FILTER (unseen) AS n_unseen,
    coalesce(sum(log10(ratio) + backoffs * log10(0.4)), 0) AS log10_score,
    pow(10, -log10_score / nullif(n_words, 0)) AS perplexity
FROM documents LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
