-- Each labelled campaign's duration in seconds, beside the Tukey hinges of its outcome.
WITH placed AS (
    SELECT
        project_id,
        final_status,
        deadline - launched_at AS length,
        row_number() OVER (PARTITION BY final_status ORDER BY deadline - launched_at) AS place,
        count(*) OVER (PARTITION BY final_status) AS n
    FROM $labelled_campaigns
    WHERE deadline - launched_at IS NOT NULL
), hinges AS (
    SELECT
        final_status,
        median(length) FILTER (place <= (n + 1) // 2) AS low,
        median(length) FILTER (place > n // 2) AS high
    FROM placed
    GROUP BY final_status
)
SELECT *, length NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low) AS is_outlier
FROM placed JOIN hinges USING (final_status)
