SELECT (row_number() OVER (ORDER BY label))::INT AS region_key,
       min(spelling) AS region_name,
       label AS region_name_upper,
       false AS is_unknown,
       min(field) AS source_notes
FROM region_mentions
GROUP BY label
UNION ALL
SELECT count(DISTINCT label)::INT + 1, 'Unknown', 'UNKNOWN', true, 'System row for NULL/unmapped regions'
FROM region_mentions
