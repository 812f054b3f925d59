SELECT application_id,
       candidate_id,
       req_id,
       coalesce(source_id, 'UNKNOWN') AS source_id,
       coalesce(campaign_id, 'UNKNOWN') AS campaign_id,
       coalesce(region, 'Unknown') AS region,
       coalesce(specialty, 'Unknown') AS specialty,
       apply_date,
       screen_date,
       interview_date,
       offer_date,
       accepted_offer_date,
       start_date,
       termination_date,
       (offer_date - apply_date)::INT AS days_to_offer,
       (start_date - apply_date)::INT AS days_to_start
FROM (
    SELECT application_id, min(candidate_id) AS candidate_id, min(req_id) AS req_id,
           min(campaign_id) AS campaign_id, min(apply_date) AS apply_date
    FROM fact_application
    GROUP BY 1
)
JOIN located_applications USING (application_id)
LEFT JOIN (
    SELECT application_id,
           min(event_ts::DATE) FILTER (to_stage = 'Screen') AS screen_date,
           min(event_ts::DATE) FILTER (to_stage = 'Interview') AS interview_date
    FROM fact_stage_event
    GROUP BY 1
) USING (application_id)
LEFT JOIN (
    SELECT application_id,
           min(offer_date) FILTER (upper(rtrim(offer_status, ' ')) = 'ACCEPTED') AS accepted_offer_date,
           min(offer_date) AS offer_date
    FROM fact_offer
    GROUP BY 1
) USING (application_id)
LEFT JOIN (
    SELECT application_id, min(start_date) AS start_date, min(termination_date) AS termination_date
    FROM fact_hire_hris
    GROUP BY 1
) USING (application_id)
