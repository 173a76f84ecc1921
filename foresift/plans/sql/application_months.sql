SELECT ids, split, source_column, coalesce(strftime(day, '%Y%m'), 'NA') AS level
FROM (
    SELECT
        ids,
        split,
        unnest(['last_payment', 'end_last_loan']) AS source_column,
        unnest([paid_on, ended_on]) AS day
    FROM $typed_applications
)
