WITH leads AS (SELECT candidate_id, min(lead_create_date) AS created FROM fact_candidate GROUP BY 1),
openings AS (
    SELECT req_id, min(open_date) AS opened, min(close_date) AS closed FROM fact_requisition GROUP BY 1
),
applications AS (SELECT application_id, min(apply_date) AS applied FROM fact_application GROUP BY 1),
offers AS (SELECT application_id, min(offer_date) AS offered FROM fact_offer GROUP BY 1)
SELECT 'apply_before_lead' AS rule,
       count(apply_date - created) AS checked_rows,
       count(*) FILTER (apply_date < created) AS bad_rows
FROM fact_application JOIN leads USING (candidate_id)
UNION ALL
SELECT 'apply_before_open', count(apply_date - opened), count(*) FILTER (apply_date < opened)
FROM fact_application JOIN openings USING (req_id)
UNION ALL
SELECT 'apply_after_close', count(apply_date - closed), count(*) FILTER (apply_date > closed)
FROM fact_application JOIN openings USING (req_id)
UNION ALL
SELECT 'event_before_apply', count(event_ts::DATE - applied), count(*) FILTER (event_ts::DATE < applied)
FROM fact_stage_event JOIN applications USING (application_id)
UNION ALL
SELECT 'offer_before_apply', count(offer_date - applied), count(*) FILTER (offer_date < applied)
FROM fact_offer JOIN applications USING (application_id)
UNION ALL
SELECT 'start_before_offer', count(start_date - offered), count(*) FILTER (start_date < offered)
FROM fact_hire_hris JOIN offers USING (application_id)
