SELECT 'fact_requisition -> dim_facility (facility_id)' AS tablenames_and_foreign_key,
       count(facility_id) AS orphan_count
FROM fact_requisition ANTI JOIN dim_facility USING (facility_id)
UNION ALL SELECT 'fact_requisition -> dim_role (role_id)', count(role_id)
FROM fact_requisition ANTI JOIN dim_role USING (role_id)
UNION ALL SELECT 'fact_requisition -> dim_recruiter (recruiter_id)', count(recruiter_id)
FROM fact_requisition ANTI JOIN dim_recruiter USING (recruiter_id)
UNION ALL SELECT 'fact_application -> fact_candidate (candidate_id)', count(candidate_id)
FROM fact_application ANTI JOIN fact_candidate USING (candidate_id)
UNION ALL SELECT 'fact_application -> fact_requisition (req_id)', count(req_id)
FROM fact_application ANTI JOIN fact_requisition USING (req_id)
UNION ALL SELECT 'fact_application -> dim_source (source_id)', count(source_id)
FROM fact_application ANTI JOIN dim_source USING (source_id)
UNION ALL SELECT 'fact_application -> dim_campaign (campaign_id)', count(campaign_id)
FROM fact_application ANTI JOIN dim_campaign USING (campaign_id)
UNION ALL SELECT 'fact_offer -> fact_application (application_id)', count(application_id)
FROM fact_offer ANTI JOIN fact_application USING (application_id)
UNION ALL SELECT 'fact_hire_hris -> fact_application (application_id)', count(application_id)
FROM fact_hire_hris ANTI JOIN fact_application USING (application_id)
UNION ALL SELECT 'fact_stage_event -> fact_application (application_id)', count(application_id)
FROM fact_stage_event ANTI JOIN fact_application USING (application_id)
UNION ALL SELECT 'fact_stage_event -> dim_recruiter (recruiter_id)', count(recruiter_id)
FROM fact_stage_event ANTI JOIN dim_recruiter USING (recruiter_id)
UNION ALL SELECT 'fact_job_board_daily -> dim_source (source_id)', count(source_id)
FROM fact_job_board_daily ANTI JOIN dim_source USING (source_id)
UNION ALL SELECT 'fact_job_board_daily -> dim_campaign (campaign_id)', count(campaign_id)
FROM fact_job_board_daily ANTI JOIN dim_campaign USING (campaign_id)
