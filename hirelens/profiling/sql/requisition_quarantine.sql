SELECT req_id,
       open_date,
       close_date,
       concat_ws(
           ',',
           CASE WHEN coalesce(trim(req_id, ' '), '') = '' THEN 'missing_key' END,
           CASE WHEN trim(req_id, ' ') <> '' AND count(*) OVER (PARTITION BY req_id) > 1
                THEN 'repeated_key' END,
           CASE WHEN r.facility_id IS NOT NULL AND f.facility_id IS NULL THEN 'orphan_facility' END,
           CASE WHEN r.role_id IS NOT NULL AND o.role_id IS NULL THEN 'orphan_role' END,
           CASE WHEN r.recruiter_id IS NOT NULL AND c.recruiter_id IS NULL THEN 'orphan_recruiter' END,
           CASE WHEN open_date IS NULL THEN 'missing_open_date' END,
           CASE WHEN close_date < open_date THEN 'closed_before_open' END,
           CASE WHEN upper(rtrim(status, ' ')) = 'CLOSED' AND close_date IS NULL
                THEN 'closed_without_date' END
       ) AS reasons,
       reasons <> '' AS is_quarantined
FROM fact_requisition r
LEFT JOIN facility_profiles f ON f.facility_id = r.facility_id
LEFT JOIN role_profiles o ON o.role_id = r.role_id
LEFT JOIN (SELECT DISTINCT recruiter_id FROM dim_recruiter) c ON c.recruiter_id = r.recruiter_id
