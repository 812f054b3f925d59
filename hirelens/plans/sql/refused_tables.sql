-- The tables that a refresh does not publish: those with too wide a text, and those that hold their keys.
SELECT unnest(['dim_specialty', 'fact_staffing_risk']) AS table_name
FROM build_dim_specialty WHERE length(specialty_name) > 255
UNION SELECT unnest(['dim_region', 'dim_recruiter_conformed', 'fact_staffing_risk'])
FROM build_dim_region WHERE length(region_name) > 100
UNION SELECT 'dim_recruiter_conformed'
FROM build_dim_recruiter
WHERE greatest(length(recruiter_id), length(recruiter_level)) > 50
   OR greatest(length(recruiter_name), length(team_specialty_focus)) > 200
UNION SELECT 'fact_spend_effectiveness'
FROM build_spend_effectiveness WHERE greatest(length(source_id), length(campaign_id)) > 50
UNION SELECT 'fact_quality_stability'
FROM build_quality_stability WHERE length(source_id) > 50 OR greatest(length(source_type), length(channel)) > 100
UNION SELECT 'fact_offer_decline_reasons'
FROM build_offer_decline_reasons WHERE length(source_id) > 50 OR length(decline_reason) > 200
