WITH months AS (
    SELECT slice_type, slice_id, month_start_date, sum(total_spend_usd)::DECIMAL(18, 2) AS spend
    FROM (
        SELECT *, unnest(['source', 'campaign']) AS slice_type, unnest([source_id, campaign_id]) AS slice_id
        FROM spend_monthly
    )
    GROUP BY 1, 2, 3
),
paired AS (
    SELECT present.*,
           past.spend AS past_spend,
           date_diff('month', past.month_start_date, present.month_start_date) AS months_back
    FROM months present
    JOIN months past USING (slice_type, slice_id)
)
SELECT slice_type,
       slice_id,
       month_start_date,
       spend AS total_spend_usd,
       avg(past_spend) FILTER (months_back BETWEEN 0 AND 2) AS rolling_avg_spend_usd,
       max(past_spend) FILTER (months_back = 12) AS prior_year_spend_usd,
       (spend - prior_year_spend_usd)::DECIMAL(18, 2) AS yoy_change_usd,
       yoy_change_usd::DOUBLE / nullif(prior_year_spend_usd, 0) AS yoy_rate
FROM paired
GROUP BY 1, 2, 3, 4
