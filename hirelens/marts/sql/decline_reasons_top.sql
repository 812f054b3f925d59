SELECT *
FROM build_offer_decline_reasons
ORDER BY month_start_date DESC, declined_offers DESC, source_id, decline_reason
LIMIT 25
