WITH labelled AS (
    SELECT h.*,
           coalesce(region, 'Unknown') AS place,
           coalesce(specialty, 'Unknown') AS field,
           coalesce(source_type_label, 'Unknown') AS origin
    FROM fact_hire_hris h
    LEFT JOIN located_applications USING (application_id)
    LEFT JOIN source_profiles USING (source_id)
)
SELECT coalesce(place, 'All') AS region,
       coalesce(field, 'All') AS specialty,
       coalesce(origin, 'All') AS source_type,
       count(*) AS hires,
       count(*) FILTER (early_attrition_90d_flag) AS early_attrition_hires_90d,
       early_attrition_hires_90d / hires AS early_attrition_rate_90d,
       avg(performance_rating_6mo) AS avg_performance_rating_6mo
FROM labelled
GROUP BY CUBE (place, field, origin)
HAVING count(*) > 0
