SELECT (row_number() OVER (ORDER BY label))::INT AS specialty_key,
       min(spelling) AS specialty_name,
       label AS specialty_name_upper,
       false AS is_unknown,
       min(field) AS source_notes
FROM specialty_mentions
GROUP BY label
UNION ALL
SELECT count(DISTINCT label)::INT + 1, 'Unknown', 'UNKNOWN', true, 'System row for NULL/unmapped specialties'
FROM specialty_mentions
