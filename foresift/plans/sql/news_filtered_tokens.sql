WITH spaced AS (
    SELECT article_id, rtrim(regexp_replace(lower(body), '[\t\n\v\f\r]', ' ', 'g'), ' ') AS text
    FROM news_articles
), cut AS (
    SELECT
        article_id,
        CASE WHEN text <> '' THEN string_split(text, ' ') ELSE [] END AS pieces,
        (SELECT coalesce(list(entry), []) FROM word_lists WHERE list_name = 'stop_pt') AS stop_words
    FROM spaced
), kept AS (
    SELECT *, [piece FOR piece IN pieces IF NOT list_contains(stop_words, piece)] AS tokens FROM cut
)
SELECT article_id, len(pieces)::INT AS n_tokens, len(tokens)::INT AS n_kept, tokens FROM kept
