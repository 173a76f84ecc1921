WITH timed AS (
    SELECT
        *,
        make_timestamp(created_at * 1000000) AS created,
        make_timestamp(launched_at * 1000000) AS launched,
        make_timestamp(deadline * 1000000) AS due,
        make_timestamp(state_changed_at * 1000000) AS changed
    FROM $valid_campaigns
)
SELECT
    project_id,
    (launched_at - created_at) / 86400 AS prep_days,
    (deadline - launched_at) / 86400 AS duration_days,
    (deadline - created_at) / 86400 AS lifespan_days,
    (deadline - state_changed_at) / 86400 AS extra_days,
    (extra_days > 0)::INT AS ended_early,
    ((dayofyear(created) - 1) // 7 + 1)::INT AS created_week,
    ((dayofyear(due) - 1) // 7 + 1)::INT AS deadline_week,
    hour(launched)::INT AS launch_hour,
    (isodow(due) IN (6, 7))::INT AS deadline_weekend,
    strftime(created, '%Y%m')::INT AS created_month,
    strftime(launched, '%Y%m')::INT AS launched_month,
    strftime(due, '%Y%m')::INT AS deadline_month,
    strftime(changed, '%Y%m')::INT AS changed_month,
    due AS deadline_ts,
    strftime(due, '%a %b ') || lpad(day(due)::TEXT, 2, ' ') || strftime(due, ' %H:%M:%S ')
        || year(due) AS deadline_text
FROM timed
