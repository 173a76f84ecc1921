WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
judged AS (
    SELECT doc_id, part, concat(
        if(len(words) < 50, 'A', ''),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(whole, '[A-Z]')) > 5 * length(whole), 'C', ''),
        if(regexp_matches(whole, '[#\x24%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY whole), 'E', '')
    ) AS fails
    FROM texts
),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter
    FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)
),
fates AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS filter, fails,
        quality, toxic,
        coalesce(list_min([s FOR s IN range(1, 6) IF contains(fails, filter_order[s])]), 6) AS lost_at
    FROM judged LEFT JOIN labels USING (doc_id), orders, range(1, 6) AS steps(step)
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step,
    count(*) FILTER (lost_at > step) AS kept,
    count(*) FILTER (lost_at = step) AS removed,
    count(*) FILTER (lost_at < step AND contains(fails, filter)) AS redundant,
    count(*) FILTER (fails = filter) AS unique_fails,
    count(*) FILTER (lost_at = step AND quality = 1) AS good_lost,
    count(*) FILTER (lost_at = step AND toxic = 1) AS toxic_lost,
    (sum(removed) OVER (PARTITION BY part, filter))::BIGINT AS shapley,
    filter
FROM fates
GROUP BY part, filter_order, step, filter
