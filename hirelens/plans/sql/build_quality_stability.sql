SELECT month_start_date,
       source_id,
       source_type,
       channel,
       is_paid,
       coalesce(h.hires, 0) AS hires,
       coalesce(h.early_attrition_hires_90d, 0) AS early_attrition_hires_90d,
       ((20000 * h.early_attrition_hires_90d + h.hires) // (2 * h.hires) * 0.0001)::DECIMAL(9, 4)
           AS early_attrition_rate_90d,
       coalesce(o.offers, 0) AS offers,
       coalesce(o.declined_offers, 0) AS declined_offers,
       ((20000 * o.declined_offers + o.offers) // (2 * o.offers) * 0.0001)::DECIMAL(9, 4)
           AS offer_decline_rate,
       avg_performance_rating_6mo
FROM hire_stability h
FULL JOIN offer_declines o USING (month_start_date, source_id)
LEFT JOIN source_profiles USING (source_id)
