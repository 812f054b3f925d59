SELECT month_start_date, source_id, min(spelling) AS decline_reason, count(*) AS declined_offers
FROM (SELECT *, coalesce(nullif(trim(decline_reason, ' '), ''), 'UNKNOWN') AS spelling FROM credited_offers)
WHERE is_declined
GROUP BY month_start_date, source_id, upper(spelling)
