SELECT 'fact_offer' AS table_name,
       unnest(['not_null', 'not_null', 'not_null', 'max_length', 'max_length', 'primary_key']) AS rule,
       unnest(['offer_id', 'application_id', 'offer_date', 'offer_id', 'decline_reason', 'offer_id'])
           AS column_name,
       unnest([count(*) - count(offer_id), count(*) - count(application_id), count(*) - count(offer_date),
               count(*) FILTER (length(offer_id) > 50), count(*) FILTER (length(decline_reason) > 200),
               count(offer_id) - count(DISTINCT offer_id)]) AS bad_rows
FROM fact_offer
UNION ALL
SELECT 'fact_job_board_daily',
       unnest(['not_null', 'not_null', 'not_null', 'max_length', 'max_length']),
       unnest(['date', 'source_id', 'campaign_id', 'source_id', 'campaign_id']),
       unnest([count(*) - count(date), count(*) - count(source_id), count(*) - count(campaign_id),
               count(*) FILTER (length(source_id) > 50), count(*) FILTER (length(campaign_id) > 50)])
FROM fact_job_board_daily
UNION ALL
SELECT 'fact_job_board_daily', 'primary_key', 'date,source_id,campaign_id',
       count(*) - count(DISTINCT row(date, source_id, campaign_id))
FROM fact_job_board_daily
WHERE date IS NOT NULL AND source_id IS NOT NULL AND campaign_id IS NOT NULL
