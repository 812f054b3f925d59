WITH cells AS (
    SELECT s.* EXCLUDE (daily_rows),
           if('UNKNOWN' IN (source_id, campaign_id), 0, coalesce(hire_count, 0)) AS total_hires,
           if('UNKNOWN' IN (source_id, campaign_id), 0, coalesce(offer_count, 0)) AS total_offers,
           (total_spend_usd * 100)::BIGINT AS cents
    FROM spend_monthly s
    LEFT JOIN attributed_hires USING (month_start_date, source_id, campaign_id)
    LEFT JOIN attributed_offers USING (month_start_date, source_id, campaign_id)
)
SELECT * EXCLUDE (cents),
       (sign(cents) * ((2 * abs(cents) + total_applications) // nullif(2 * greatest(total_applications, 0), 0))
           * 0.01)::DECIMAL(18, 2) AS cost_per_application,
       (sign(cents) * ((2 * abs(cents) + total_hires) // nullif(2 * total_hires, 0))
           * 0.01)::DECIMAL(18, 2) AS cost_per_hire
FROM cells
