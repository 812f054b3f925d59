WITH audited (table_name, pk_column, ids) AS (
    SELECT 'dim_source', 'source_id', list(source_id) FROM dim_source
    UNION ALL SELECT 'dim_role', 'role_id', list(role_id) FROM dim_role
    UNION ALL SELECT 'dim_facility', 'facility_id', list(facility_id) FROM dim_facility
    UNION ALL SELECT 'dim_recruiter', 'recruiter_id', list(recruiter_id) FROM dim_recruiter
    UNION ALL SELECT 'dim_campaign', 'campaign_id', list(campaign_id) FROM dim_campaign
    UNION ALL SELECT 'fact_candidate', 'candidate_id', list(candidate_id) FROM fact_candidate
    UNION ALL SELECT 'fact_requisition', 'req_id', list(req_id) FROM fact_requisition
    UNION ALL SELECT 'fact_application', 'application_id', list(application_id) FROM fact_application
    UNION ALL SELECT 'fact_offer', 'offer_id', list(offer_id) FROM fact_offer
    UNION ALL SELECT 'fact_hire_hris', 'hire_id', list(hire_id) FROM fact_hire_hris
    UNION ALL SELECT 'fact_stage_event', 'stage_event_id', list(stage_event_id) FROM fact_stage_event
)
SELECT table_name,
       pk_column,
       (SELECT count(*) FROM unnest(ids) t (id)) AS total_rows,
       (SELECT count(*) FROM unnest(ids) t (id) WHERE id IS NULL) AS null_pk,
       (SELECT count(*) FROM unnest(ids) t (id) WHERE trim(id, ' ') = '') AS blank_pk,
       (SELECT count(id) - count(DISTINCT id) FROM unnest(ids) t (id)) AS duplicate_pk
FROM audited
