SELECT
    split,
    count(*) AS n_campaigns,
    count(*) FILTER (final_status IN (0, 1)) AS n_labelled,
    count(*) FILTER (final_status = 1) AS n_funded,
    n_funded / nullif(n_labelled, 0) AS success_rate,
    make_timestamp(min(created_at) * 1000000) AS first_created,
    make_timestamp(max(created_at) * 1000000) AS last_created,
    make_timestamp(max(deadline) * 1000000) AS last_deadline
FROM $valid_campaigns
GROUP BY split
