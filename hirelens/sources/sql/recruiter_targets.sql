-- One row per trimmed recruiter id.
SELECT trim(recruiter_id, ' ') AS recruiter_id, min(capacity_target_open_reqs) AS target
FROM dim_recruiter
WHERE trim(recruiter_id, ' ') <> ''
GROUP BY 1
