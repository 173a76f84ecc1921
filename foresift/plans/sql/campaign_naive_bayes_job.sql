WITH texts AS (
    SELECT
        project_id, split, final_status,
        coalesce(nullif(COLUMNS(['name', 'description', 'keywords']), ''), 'nan')
    FROM campaigns
), cells AS (
    SELECT project_id, split, final_status, unnest(range(6)) AS feature, unnest([
        length(name), length(description), length(keywords), len(string_split(name, ' ')),
        len(string_split(description, ' ')), len(string_split(keywords, '-'))
    ]) AS x
    FROM texts
), labelled AS (
    SELECT * FROM cells WHERE split = 'train' AND final_status IN (0, 1)
), spreads AS (
    SELECT var_pop(x) AS overall FROM labelled GROUP BY feature
), classes AS (
    SELECT
        feature, 2 * final_status - 1 AS side, count(*) AS n, avg(x) AS mean,
        var_pop(x) + 1e-9 * (SELECT max(overall) FROM spreads) AS variance
    FROM labelled
    GROUP BY feature, final_status
), scored AS (
    SELECT
        project_id,
        sum(side * (ln(n) / 6 - ln(variance) / 2 - (x - mean) ** 2 / (2 * variance))) AS log_odds
    FROM cells JOIN classes USING (feature)
    WHERE split = 'test'
    GROUP BY project_id
)
SELECT
    project_id,
    (1 + tanh(log_odds / 2)) / 2 AS probability,
    (probability > 0.5)::INT AS final_status
FROM scored
