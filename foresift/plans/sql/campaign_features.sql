WITH opinions AS (
    SELECT project_id, coalesce(sum(score), 0)::BIGINT AS sentiment
    FROM $description_words LEFT JOIN $signed_lexicon USING (word)
    GROUP BY project_id
)
SELECT
    project_id, split, final_status, sentiment, prep_days, duration_days, extra_days, dollar_goal,
    name_len, desc_len, keywords_len, desc_count,
    coalesce(lower(disable_communication) = 'true', false)::INT AS communication_disabled,
    created_week, deadline_week, launch_hour, ended_early,
    (region_name = 'Northern America')::INT AS is_northern_america,
    deadline_weekend,
    (created_month // 100 = 2010)::INT AS is_2010,
    (created_month // 100 = 2011)::INT AS is_2011,
    (created_month // 100 = 2012)::INT AS is_2012,
    (created_month // 100 = 2013)::INT AS is_2013,
    (created_month // 100 >= 2014)::INT AS since_2014,
    (created_month // 100 >= 2015)::INT AS since_2015
FROM campaigns
JOIN $campaign_time_features USING (project_id)
JOIN $campaign_text_sizes USING (project_id)
JOIN $campaign_dollar_goals USING (project_id)
LEFT JOIN opinions USING (project_id)
LEFT JOIN country_regions USING (country)
