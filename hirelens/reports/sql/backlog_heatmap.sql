SELECT specialty,
       count(*) FILTER (region = 'NORTHMARCH') AS northmarch,
       count(*) FILTER (region = 'LAKEREACH') AS lakereach,
       count(*) FILTER (region = 'PINECOAST') AS pinecoast,
       count(*) FILTER (region = 'REDMESA') AS redmesa,
       count(*) FILTER (region = 'MIDVALE') AS midvale,
       count(*) FILTER (region = 'RÍO CLARO') AS rio_claro,
       count(*) FILTER (region <> 'Unknown')
           - (northmarch + lakereach + pinecoast + redmesa + midvale + rio_claro) AS other_regions,
       count(*) FILTER (region = 'Unknown') AS unknown_region,
       count(*) AS total_open_reqs
FROM located_requisitions
WHERE open_date <= '2026-03-31' AND coalesce(close_date, 'infinity') > '2026-03-31'
GROUP BY specialty
