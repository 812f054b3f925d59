WITH summed (report, report_rows, findings) AS (
    SELECT 'row_counts', count(*), count(*) FILTER (row_count = 0) FROM row_counts
    UNION ALL
    SELECT 'source_date_coverage', count(*), count(*) - count(date_1_min) FROM source_date_coverage
    UNION ALL
    SELECT 'primary_key_quality', count(*), sum(null_pk + blank_pk + duplicate_pk) FROM primary_key_quality
    UNION ALL
    SELECT 'job_board_key_quality', count(*), sum(null_in_composite_key + duplicate_composite_key)
    FROM job_board_key_quality
    UNION ALL
    SELECT 'orphan_key_counts', count(*), sum(orphan_count) FROM orphan_key_counts
    UNION ALL
    SELECT 'lifecycle_rule_violations', count(*), sum(bad_row_count) FROM lifecycle_rule_violations
    UNION ALL
    SELECT 'duplicate_stage_events_top', count(*), sum(dup_count) FROM duplicate_stage_events_top
    UNION ALL
    SELECT 'sla_flag_coherence', count(*), sum(inconsistent_sla_rows) FROM sla_flag_coherence
    UNION ALL
    SELECT 'kpi_readiness_rates', count(*), sum(bad_rows) FROM kpi_readiness_rates
)
SELECT report, report_rows, coalesce(findings, 0)::BIGINT AS findings FROM summed
