WITH points AS (
    SELECT source_id, count(*) AS volume, count(*) FILTER (early_attrition_90d_flag) AS leavers, leavers / volume AS rate
    FROM credited_hires
    WHERE start_date <= DATE '2025-12-31'
    GROUP BY source_id, month_start_date
),
sliced AS (
    SELECT *, volume > avg(volume) OVER (PARTITION BY slice_type, slice_id) AS is_high
    FROM (SELECT *, unnest(['source', 'all']) AS slice_type, unnest([source_id, 'ALL']) AS slice_id FROM points)
)
SELECT slice_type,
       slice_id,
       count(*) AS source_months,
       sum(volume)::BIGINT AS hires,
       sum(leavers) FILTER (is_high) / sum(volume) FILTER (is_high) AS high_volume_attrition_rate,
       sum(leavers) FILTER (NOT is_high) / sum(volume) FILTER (NOT is_high) AS low_volume_attrition_rate,
       if(count(DISTINCT volume) > 1 AND count(DISTINCT rate) > 1, round(corr(volume, rate), 6), NULL) AS correlation
FROM sliced
GROUP BY 1, 2
