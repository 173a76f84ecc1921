WITH columns AS (
    SELECT
        table_name,
        column_name,
        ordinal_position::INT AS position,
        lower(data_type).replace('varchar', 'string').replace('integer', 'int') AS data_type,
        count(*) OVER (PARTITION BY table_name)::INT AS column_count
    FROM information_schema.columns
), counted AS (
    SELECT 'campaigns' AS table_name, split AS part, count(*) AS row_count, count(COLUMNS(*))
    FROM campaigns GROUP BY split
    UNION ALL BY NAME
    SELECT 'credit_applications' AS table_name, split AS part, count(*) AS row_count, count(COLUMNS(*))
    FROM credit_applications GROUP BY split
), filled AS (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (table_name, part, row_count))
    INTO NAME column_name VALUE n_filled
)
SELECT
    table_name, part AS split, column_name, position, data_type, row_count, column_count,
    row_count - n_filled AS null_count
FROM filled JOIN columns USING (table_name, column_name)
