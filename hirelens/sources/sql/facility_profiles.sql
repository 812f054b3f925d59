-- One row per facility id.
SELECT facility_id, min(nullif(upper(trim(region, ' ')), '')) AS region, min(is_rural) AS is_rural
FROM dim_facility
GROUP BY facility_id
