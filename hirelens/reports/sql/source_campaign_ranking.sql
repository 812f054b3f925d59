WITH totals AS (
    SELECT slice_type, slice_id,
           sum(total_spend_usd) AS spend, count(start_date) AS hires, (spend * 100)::BIGINT AS cents
    FROM (
        SELECT *, unnest(['source', 'campaign']) AS slice_type, unnest([source_id, campaign_id]) AS slice_id
        FROM (FROM credited_hires UNION ALL BY NAME FROM spend_monthly)
    )
    GROUP BY 1, 2
)
SELECT slice_type,
       slice_id,
       spend::DECIMAL(18, 2) AS total_spend_usd,
       hires,
       (sign(cents) * ((2 * abs(cents) + hires) // nullif(2 * hires, 0)) * 0.01)::DECIMAL(18, 2)
           AS cost_per_hire,
       (dense_rank() OVER (PARTITION BY slice_type ORDER BY hires DESC))::INT AS hire_rank
FROM totals
