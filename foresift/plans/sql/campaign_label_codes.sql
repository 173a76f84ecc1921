SELECT
    project_id,
    split,
    CASE WHEN country IS NOT NULL THEN dense_rank() OVER (ORDER BY country) - 1 END::INT
        AS country_code,
    CASE WHEN country IS NOT NULL THEN
        dense_rank() OVER (PARTITION BY split ORDER BY country) - 1
    END::INT AS country_code_in_split,
    CASE WHEN disable_communication IS NOT NULL THEN
        dense_rank() OVER (ORDER BY lower(disable_communication)) - 1
    END::INT AS communication_code
FROM campaigns
