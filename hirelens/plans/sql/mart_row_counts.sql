SELECT 'fact_enterprise_health' AS table_name, count(*) AS row_count FROM build_enterprise_health
UNION ALL SELECT 'fact_staffing_risk', count(*) FROM build_staffing_risk
UNION ALL SELECT 'fact_spend_effectiveness', count(*) FROM build_spend_effectiveness
UNION ALL SELECT 'fact_quality_stability', count(*) FROM build_quality_stability
UNION ALL SELECT 'fact_offer_decline_reasons', count(*) FROM build_offer_decline_reasons
UNION ALL SELECT 'fact_recruiter_capacity', count(*) FROM build_recruiter_capacity
