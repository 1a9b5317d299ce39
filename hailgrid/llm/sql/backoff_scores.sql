WITH words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[^\x20\x09-\x0D]+') AS list FROM documents)
), trigrams AS (
    SELECT *, lag(word) OVER in_text AS second, lag(word, 2) OVER in_text AS first
    FROM words
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), elsewhere AS (
    SELECT doc_id, place,
           greatest(count(*) OVER () - count(*) OVER (PARTITION BY doc_id), 1) AS n0,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc_id, word) AS n1,
           count(*) OVER (PARTITION BY second, word)
               - count(*) OVER (PARTITION BY doc_id, second, word) AS n2,
           count(*) OVER (PARTITION BY first, second, word)
               - count(*) OVER (PARTITION BY doc_id, first, second, word) AS n3
    FROM trigrams
), scores AS (
    SELECT doc_id, n1,
           if(n1 > 0, n1 / n0, 0.4::DOUBLE / n0) AS s1,
           CASE WHEN place < 2 THEN s1 WHEN n2 > 0 THEN n2 / lag(n1) OVER in_text ELSE 0.4 * s1 END AS s2,
           CASE WHEN place < 3 THEN s2 WHEN n3 > 0 THEN n3 / lag(n2) OVER in_text ELSE 0.4 * s2 END AS s3
    FROM elsewhere
    WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(s3) AS n_words, count(*) FILTER (n1 = 0) AS n_unknown,
       coalesce(sum(log10(s3)), 0) AS log10_score, 10 ** -avg(log10(s3)) AS perplexity
FROM documents LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
