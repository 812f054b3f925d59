-- One row per application id, with its source and the region and specialty of its requisition.
SELECT application_id, source_id, region, specialty
FROM (
    SELECT application_id, min(req_id) AS req_id, min(source_id) AS source_id FROM fact_application GROUP BY 1
)
LEFT JOIN (
    SELECT req_id, min(facility_id) AS facility_id, min(role_id) AS role_id FROM fact_requisition GROUP BY 1
) USING (req_id)
LEFT JOIN facility_profiles USING (facility_id)
LEFT JOIN role_profiles USING (role_id)
