SELECT field AS source_field, label AS region_value, count(*) AS row_count
FROM region_mentions
WHERE label NOT IN (SELECT label FROM region_mentions WHERE field = 'dim_campaign.region')
GROUP BY ALL
