SELECT
    project_id,
    concat_ws(' ', description, name, keywords)
        .replace('"', '')
        .regexp_replace('[^\p{L}\p{N}]', ' ', 'g')
        .replace('  ', ' ') AS clean_text,
    concat_ws('/', project_id, keywords) AS link
FROM campaigns
