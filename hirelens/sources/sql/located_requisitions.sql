-- Every requisition row with the attributes of its facility and role.
SELECT r.*,
       coalesce(f.region, 'Unknown') AS region,
       coalesce(o.specialty, 'Unknown') AS specialty,
       f.is_rural,
       o.is_hard_to_fill
FROM fact_requisition r
LEFT JOIN facility_profiles f USING (facility_id)
LEFT JOIN role_profiles o USING (role_id)
