-- Every non-empty region value, with the field in which it stands.
SELECT field, trim(region, ' ') AS spelling, upper(spelling) AS label
FROM (
    SELECT 'dim_campaign.region' AS field, region FROM dim_campaign
    UNION ALL SELECT 'dim_facility.region', region FROM dim_facility
    UNION ALL SELECT 'dim_recruiter.region', region FROM dim_recruiter
    UNION ALL SELECT 'fact_candidate.region', region FROM fact_candidate
)
WHERE spelling <> ''
