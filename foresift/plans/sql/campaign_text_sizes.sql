SELECT
    project_id,
    length(name)::INT AS name_len,
    length(description)::INT AS desc_len,
    length(keywords)::INT AS keywords_len,
    len(regexp_extract_all(name, '[\p{L}\p{M}\p{N}_]+'))::INT AS name_count,
    len(regexp_extract_all(description, '[\p{L}\p{M}\p{N}_]+'))::INT AS desc_count,
    len(regexp_extract_all(keywords, '[\p{L}\p{M}\p{N}_]+'))::INT AS keywords_count,
    len(string_split(name, ' '))::INT AS name_pieces,
    len(string_split(description, ' '))::INT AS desc_pieces,
    len(string_split(keywords, '-'))::INT AS keywords_pieces
FROM campaigns
