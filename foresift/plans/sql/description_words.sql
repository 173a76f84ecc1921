-- One row per occurrence of a word that is no stop word.
SELECT *
FROM (
    SELECT project_id, split, unnest(regexp_extract_all(
        lower(description), '[\p{L}\p{M}\p{N}_]+(?:[''’.][\p{L}\p{M}\p{N}_]+)*'
    )) AS word
    FROM campaigns
)
WHERE word NOT IN (SELECT entry FROM word_lists WHERE list_name = 'stop_en')
