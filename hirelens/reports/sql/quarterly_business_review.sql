WITH activity AS (
    SELECT close_date AS day, region, close_date - open_date AS days
    FROM located_requisitions
    WHERE days IS NOT NULL
    UNION ALL BY NAME
    SELECT offer_date AS day, region, upper(rtrim(offer_status, ' ')) = 'ACCEPTED' AS accepted
    FROM fact_offer
    LEFT JOIN located_applications USING (application_id)
    WHERE offer_date IS NOT NULL AND upper(rtrim(offer_status, ' ')) IN ('ACCEPTED', 'DECLINED')
    UNION ALL BY NAME
    SELECT event_ts::DATE AS day, region, sla_met_flag AS met
    FROM measured_events
    LEFT JOIN located_applications USING (application_id)
)
SELECT date_trunc('quarter', day)::DATE AS quarter_start_date,
       coalesce(region, 'Unknown') AS region,
       count(days) AS reqs_closed,
       avg(days) AS avg_time_to_fill_days,
       count(accepted) AS offers_decided,
       avg(accepted::INT) AS offer_accept_rate,
       count(met) AS sla_events,
       avg(met::INT) AS sla_compliance_rate
FROM activity
GROUP BY 1, 2
