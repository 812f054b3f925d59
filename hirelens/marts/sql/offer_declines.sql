SELECT month_start_date, source_id, count(*) AS offers, count(*) FILTER (is_declined) AS declined_offers
FROM credited_offers
GROUP BY ALL
