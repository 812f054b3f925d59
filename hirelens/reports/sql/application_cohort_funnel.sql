WITH applied AS (
    SELECT application_id AS id, min(apply_date) AS day, coalesce(min(source_id), 'UNKNOWN') AS source_id
    FROM fact_application
    WHERE application_id IS NOT NULL
    GROUP BY 1
),
started AS (SELECT application_id AS id, min(start_date) AS start_date FROM fact_hire_hris GROUP BY 1)
SELECT date_trunc('month', day)::DATE AS cohort_month,
       source_id,
       count(*) AS applications,
       count(*) FILTER (id IN (SELECT application_id FROM fact_stage_event WHERE to_stage = 'Screen'))
           AS screened,
       count(*) FILTER (id IN (SELECT application_id FROM fact_stage_event WHERE to_stage = 'Interview'))
           AS interviewed,
       count(*) FILTER (id IN (SELECT application_id FROM fact_offer)) AS offered,
       count(*) FILTER (
           id IN (SELECT application_id FROM fact_offer WHERE upper(rtrim(offer_status, ' ')) = 'ACCEPTED')
       ) AS accepted,
       count(started.id) AS hired,
       count(started.id) / count(*) AS hire_rate,
       avg(start_date - day) AS avg_days_to_start
FROM applied
LEFT JOIN started USING (id)
WHERE day IS NOT NULL
GROUP BY 1, 2
