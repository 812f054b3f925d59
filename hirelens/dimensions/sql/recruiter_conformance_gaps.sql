SELECT source_field, id AS recruiter_id, count(*) AS row_count
FROM (
    SELECT 'fact_requisition.recruiter_id' AS source_field, trim(recruiter_id, ' ') AS id
    FROM fact_requisition
    UNION ALL
    SELECT 'fact_stage_event.recruiter_id', trim(recruiter_id, ' ') FROM fact_stage_event
)
WHERE id NOT IN ('', 'Unknown') AND id NOT IN (SELECT recruiter_id FROM recruiter_targets)
GROUP BY ALL
