WITH totals AS (
    SELECT CASE is_paid WHEN true THEN 'paid' WHEN false THEN 'non_paid' ELSE 'unknown' END AS paid_status,
           sum(total_spend_usd) AS spend,
           count(*) FILTER (kind = 'offer') AS offers,
           count(*) FILTER (kind = 'hire') AS hires,
           (spend * 100)::BIGINT AS cents
    FROM (FROM credited_outcomes UNION ALL BY NAME FROM spend_monthly)
    LEFT JOIN source_profiles USING (source_id)
    GROUP BY 1
)
SELECT paid_status,
       spend::DECIMAL(18, 2) AS total_spend_usd,
       offers,
       hires,
       hires / nullif(sum(hires) OVER (), 0) AS hire_share,
       (sign(cents) * ((2 * abs(cents) + hires) // nullif(2 * hires, 0)) * 0.01)::DECIMAL(18, 2)
           AS cost_per_hire
FROM totals
