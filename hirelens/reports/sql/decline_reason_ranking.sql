SELECT source_id,
       coalesce(nullif(upper(trim(decline_reason, ' ')), ''), 'UNKNOWN') AS decline_reason,
       count(*) AS declined_offers,
       count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS reason_share,
       (dense_rank() OVER (PARTITION BY source_id ORDER BY count(*) DESC))::INT AS reason_rank
FROM credited_offers
WHERE is_declined
GROUP BY 1, 2
