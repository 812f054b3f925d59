SELECT *
FROM build_quality_stability
ORDER BY month_start_date DESC, hires DESC, offers DESC, source_id
LIMIT 25
