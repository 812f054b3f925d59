WITH risk_slices AS (
    SELECT *, unnest(['all', 'region', 'specialty']) AS slice_type, unnest(['ALL', region, specialty]) AS slice_id
    FROM build_staffing_risk
    WHERE 'fact_staffing_risk' NOT IN (SELECT table_name FROM refused_tables)
),
spend_slices AS (
    SELECT *, unnest(['all', 'source', 'campaign']) AS slice_type, unnest(['ALL', source_id, campaign_id]) AS slice_id
    FROM build_spend_effectiveness
    WHERE 'fact_spend_effectiveness' NOT IN (SELECT table_name FROM refused_tables)
),
quality_slices AS (
    SELECT *,
           unnest(['all', 'paid']) AS slice_type,
           unnest(['ALL', CASE is_paid WHEN true THEN 'paid' WHEN false THEN 'non_paid' ELSE 'unknown' END]) AS slice_id
    FROM build_quality_stability
    WHERE 'fact_quality_stability' NOT IN (SELECT table_name FROM refused_tables)
),
page_cells AS (
    SELECT 'health' AS page, month_start_date, 'all' AS slice_type, 'ALL' AS slice_id,
           ['open_reqs_month_end', 'avg_time_to_fill_days', 'offer_accept_rate', 'sla_compliance_rate'] AS metrics,
           [open_reqs_month_end, avg_time_to_fill_days, offer_accept_rate, sla_compliance_rate]::DOUBLE[] AS figures
    FROM build_enterprise_health
    UNION ALL
    SELECT 'risk', month_start_date, slice_type, slice_id,
           ['open_reqs', 'at_risk_rate'],
           [sum(open_reqs), sum(at_risk_reqs) / sum(open_reqs)]
    FROM risk_slices
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'spend', month_start_date, slice_type, slice_id,
           ['total_spend_usd', 'cost_per_application', 'cost_per_hire'],
           [
               sum(total_spend_usd),
               if(sum(total_applications) > 0, sum(total_spend_usd)::DOUBLE / sum(total_applications), NULL),
               sum(total_spend_usd)::DOUBLE / nullif(sum(total_hires), 0)
           ]
    FROM spend_slices
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'quality', month_start_date, slice_type, slice_id,
           ['hires', 'early_attrition_rate_90d', 'offer_decline_rate', 'agency_reliance_percent'],
           [
               sum(hires),
               sum(early_attrition_hires_90d) / nullif(sum(hires), 0),
               sum(declined_offers) / nullif(sum(offers), 0),
               100 * sum(if(upper(trim(source_type, ' ')) = 'AGENCY', hires, 0)) / nullif(sum(hires), 0)
           ]
    FROM quality_slices
    GROUP BY 2, 3, 4
    UNION ALL
    SELECT 'capacity', month_start_date, 'all', 'ALL',
           ['recruiters_over_capacity', 'percent_over_capacity'],
           [recruiters_over_capacity, percent_over_capacity]
    FROM over_capacity_summary
)
SELECT page, unnest(metrics) AS metric, month_start_date, slice_type, slice_id, unnest(figures) AS value
FROM page_cells
WHERE month_start_date <= DATE '2026-03-01'
