SELECT *
FROM build_spend_effectiveness
ORDER BY month_start_date DESC, total_spend_usd DESC NULLS LAST, source_id, campaign_id
LIMIT 25
