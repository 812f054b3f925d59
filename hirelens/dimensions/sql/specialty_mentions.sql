-- Every non-empty specialty value, with the field in which it stands.
SELECT field, trim(specialty, ' ') AS spelling, upper(spelling) AS label
FROM (
    SELECT 'dim_role.specialty' AS field, specialty FROM dim_role
    UNION ALL SELECT 'dim_campaign.target_specialty', target_specialty FROM dim_campaign
    UNION ALL SELECT 'dim_recruiter.team_specialty_focus', team_specialty_focus FROM dim_recruiter
    UNION ALL SELECT 'fact_candidate.primary_specialty', primary_specialty FROM fact_candidate
)
WHERE spelling <> ''
