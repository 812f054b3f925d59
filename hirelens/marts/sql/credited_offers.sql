-- Each dated offer once per application row with its id.
SELECT o.*,
       upper(rtrim(o.offer_status, ' ')) = 'DECLINED' AS is_declined,
       date_trunc('month', o.offer_date)::DATE AS month_start_date,
       coalesce(a.source_id, 'UNKNOWN') AS source_id,
       coalesce(a.campaign_id, 'UNKNOWN') AS campaign_id
FROM fact_offer o
JOIN fact_application a USING (application_id)
WHERE o.offer_date IS NOT NULL
