-- Campaigns, with times outside the years 1 to 9999 and goals that are not finite made null.
SELECT * REPLACE (
    CASE WHEN isfinite(goal) THEN goal END AS goal,
    CASE WHEN deadline BETWEEN -62135596800 AND 253402300799 THEN deadline END AS deadline,
    CASE WHEN created_at BETWEEN -62135596800 AND 253402300799 THEN created_at END AS created_at,
    CASE WHEN launched_at BETWEEN -62135596800 AND 253402300799 THEN launched_at END AS launched_at,
    CASE WHEN state_changed_at BETWEEN -62135596800 AND 253402300799 THEN state_changed_at END
        AS state_changed_at
)
FROM campaigns
