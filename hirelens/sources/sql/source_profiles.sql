-- One row per source id.
SELECT source_id,
       min(source_type) AS source_type,
       min(channel) AS channel,
       min(is_paid) AS is_paid,
       upper(trim(min(source_type), ' ')) = 'AGENCY' AS is_agency,
       min(nullif(upper(trim(source_type, ' ')), '')) AS source_type_label
FROM dim_source
GROUP BY source_id
