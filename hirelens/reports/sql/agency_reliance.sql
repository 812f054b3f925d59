SELECT month_start_date,
       count(*) AS hires,
       count(*) FILTER (is_agency) AS agency_hires,
       100 * agency_hires / hires AS agency_reliance_percent
FROM credited_hires
LEFT JOIN source_profiles USING (source_id)
GROUP BY 1
