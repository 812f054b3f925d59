WITH segmented AS (
    SELECT *,
           unnest(['source', 'agency', 'paid']) AS segment_type,
           unnest([
               source_id,
               if(is_agency, 'agency', 'non_agency'),
               CASE is_paid WHEN true THEN 'paid' WHEN false THEN 'non_paid' ELSE 'unknown' END
           ]) AS segment
    FROM credited_outcomes
    LEFT JOIN source_profiles USING (source_id)
)
SELECT segment_type,
       segment,
       count(*) FILTER (kind = 'hire') AS hires,
       count(*) FILTER (early_attrition_90d_flag) AS early_attrition_hires_90d,
       early_attrition_hires_90d / nullif(hires, 0) AS early_attrition_rate_90d,
       count(*) FILTER (kind = 'offer') AS offers,
       count(*) FILTER (is_declined) AS declined_offers,
       declined_offers / nullif(offers, 0) AS offer_decline_rate
FROM segmented
GROUP BY 1, 2
