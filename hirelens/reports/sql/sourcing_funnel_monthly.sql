SELECT month_start_date,
       source_id,
       campaign_id,
       total_spend_usd,
       total_applications AS board_applications,
       coalesce(application_count, 0) AS application_count,
       coalesce(offer_count, 0) AS offer_count,
       coalesce(hire_count, 0) AS hire_count
FROM spend_monthly
FULL JOIN applications_monthly USING (month_start_date, source_id, campaign_id)
FULL JOIN attributed_offers USING (month_start_date, source_id, campaign_id)
FULL JOIN attributed_hires USING (month_start_date, source_id, campaign_id)
