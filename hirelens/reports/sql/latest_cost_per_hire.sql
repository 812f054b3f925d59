WITH months AS (
    SELECT slice_type, slice_id, month_start_date,
           sum(total_spend_usd) AS spend, sum(total_hires) AS hires, (spend * 100)::BIGINT AS cents
    FROM (
        SELECT *,
               unnest(['all', 'source', 'campaign']) AS slice_type,
               unnest(['ALL', source_id, campaign_id]) AS slice_id
        FROM build_spend_effectiveness
        WHERE month_start_date <= '2026-03-31'
    )
    GROUP BY 1, 2, 3
)
SELECT slice_type,
       slice_id,
       month_start_date,
       spend::DECIMAL(18, 2) AS total_spend_usd,
       hires::BIGINT AS total_hires,
       (sign(cents) * ((2 * abs(cents) + hires) // (2 * hires)) * 0.01)::DECIMAL(18, 2) AS cost_per_hire
FROM months
WHERE hires > 0 AND spend IS NOT NULL
QUALIFY month_start_date = max(month_start_date) OVER (PARTITION BY slice_type, slice_id)
