SELECT month_start_date,
       source_id,
       count(*) AS hires,
       count(*) FILTER (early_attrition_90d_flag) AS early_attrition_hires_90d,
       (sign(sum(points)) * ((2 * abs(sum(points)) + count(points)) // nullif(2 * count(points), 0))
           * 0.0001)::DECIMAL(9, 4) AS avg_performance_rating_6mo
FROM (SELECT *, (performance_rating_6mo * 10000)::BIGINT AS points FROM credited_hires)
GROUP BY 1, 2
