WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
starts AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM words
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
            AS shingle
    FROM starts
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 3, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n_shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n_shared >= 85 * (x.n_shingles + y.n_shingles - n_shared)
),
reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reach JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
