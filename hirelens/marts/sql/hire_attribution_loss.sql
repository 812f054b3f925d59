WITH recorded AS (
    SELECT date_trunc('month', start_date)::DATE AS month_start_date,
           count(*) AS source_hires,
           count(*) - count(a.application_id) AS unlinked_hires
    FROM fact_hire_hris h
    LEFT JOIN (SELECT DISTINCT application_id FROM fact_application) a ON a.application_id = h.application_id
    WHERE start_date IS NOT NULL
    GROUP BY 1
),
pairs AS (
    SELECT month_start_date,
           CASE WHEN 'UNKNOWN' IN (source_id, campaign_id) THEN 'untagged'
                WHEN daily_rows > 0 THEN 'with spend'
                ELSE 'without spend' END AS fate
    FROM credited_hires
    LEFT JOIN spend_monthly USING (month_start_date, source_id, campaign_id)
)
SELECT month_start_date,
       source_hires,
       unlinked_hires,
       count(fate) - source_hires + unlinked_hires AS fan_out_hires,
       count(fate) AS attributed_hires,
       count(*) FILTER (fate = 'untagged') AS untagged_hires,
       count(*) FILTER (fate = 'with spend') AS hires_with_spend,
       count(*) FILTER (fate = 'without spend') AS hires_without_spend
FROM recorded
LEFT JOIN pairs USING (month_start_date)
GROUP BY 1, 2, 3
