WITH verdicts AS (
    SELECT t.recruiter_id, t.target, e.event_ts::DATE AS day, e.sla_met_flag::INT AS met
    FROM measured_events e
    JOIN recruiter_targets t ON t.recruiter_id = trim(e.recruiter_id, ' ')
    WHERE t.target IS NOT NULL
),
loads AS (
    SELECT d.recruiter_id, d.day, count(r.open_date) AS open_reqs
    FROM (SELECT DISTINCT recruiter_id, day FROM verdicts) d
    LEFT JOIN fact_requisition r
        ON trim(r.recruiter_id, ' ') = d.recruiter_id
        AND r.open_date <= d.day
        AND coalesce(r.close_date, 'infinity') > d.day
    GROUP BY ALL
)
SELECT recruiter_id,
       count(*) FILTER (open_reqs > target) AS events_over_capacity,
       count(*) FILTER (open_reqs <= target) AS events_within_capacity,
       avg(met) FILTER (open_reqs > target) AS sla_rate_over_capacity,
       avg(met) FILTER (open_reqs <= target) AS sla_rate_within_capacity,
       avg(open_reqs) AS avg_load
FROM verdicts
JOIN loads USING (recruiter_id, day)
GROUP BY recruiter_id
