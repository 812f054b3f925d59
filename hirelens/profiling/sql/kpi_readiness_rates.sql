WITH counted (table_name, metric, bad_rows, base_rows) AS (
    SELECT 'fact_requisition',
           unnest(['null_open_date', 'null_close_date', 'null_recruiter_id', 'null_role_id',
                   'null_facility_id', 'blank_recruiter_id']),
           unnest([count(*) - count(open_date), count(*) - count(close_date), count(*) - count(recruiter_id),
                   count(*) - count(role_id), count(*) - count(facility_id),
                   count(*) FILTER (trim(recruiter_id, ' ') = '')]),
           count(*)
    FROM fact_requisition
    UNION ALL
    SELECT 'fact_offer',
           unnest(['null_offer_date', 'null_offer_status', 'null_proposed_start_date', 'blank_offer_status']),
           unnest([count(*) - count(offer_date), count(*) - count(offer_status),
                   count(*) - count(proposed_start_date), count(*) FILTER (trim(offer_status, ' ') = '')]),
           count(*)
    FROM fact_offer
    UNION ALL
    SELECT 'fact_offer', 'declined_missing_reason',
           count(*) FILTER (coalesce(trim(decline_reason, ' '), '') = ''), count(*)
    FROM fact_offer
    WHERE upper(rtrim(offer_status, ' ')) = 'DECLINED'
    UNION ALL
    SELECT 'fact_hire_hris',
           unnest(['null_start_date', 'null_early_attrition_90d_flag']),
           unnest([count(*) - count(start_date), count(*) - count(early_attrition_90d_flag)]),
           count(*)
    FROM fact_hire_hris
    UNION ALL
    SELECT 'fact_stage_event',
           unnest(['null_sla_days_target', 'null_sla_met_flag', 'null_days_in_previous_stage']),
           unnest([count(*) - count(sla_days_target), count(*) - count(sla_met_flag),
                   count(*) - count(days_in_previous_stage)]),
           count(*)
    FROM fact_stage_event
)
SELECT *, ((20000 * bad_rows + base_rows) // nullif(2 * base_rows, 0) * 0.01)::DECIMAL(5, 2) AS percentage
FROM counted
