-- Each dated hire once per application row with its id.
SELECT h.*,
       date_trunc('month', h.start_date)::DATE AS month_start_date,
       coalesce(a.source_id, 'UNKNOWN') AS source_id,
       coalesce(a.campaign_id, 'UNKNOWN') AS campaign_id
FROM fact_hire_hris h
JOIN fact_application a USING (application_id)
WHERE h.start_date IS NOT NULL
