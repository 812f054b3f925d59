WITH observed AS (
    SELECT coalesce(role_id, 'UNKNOWN') AS role_id,
           least(close_date, DATE '2026-03-31') - open_date AS days,
           close_date <= '2026-03-31' AND upper(rtrim(status, ' ')) IS DISTINCT FROM 'CANCELLED' AS is_filled
    FROM fact_requisition
    WHERE open_date <= least(close_date, DATE '2026-03-31')
),
steps AS (
    SELECT role_id,
           days,
           count(*) AS ended,
           count(*) FILTER (is_filled) AS filled,
           (SELECT count(*) FROM observed w WHERE w.role_id = o.role_id AND w.days >= o.days) AS waiting
    FROM observed o
    GROUP BY role_id, days
)
SELECT role_id,
       horizon_days,
       sum(ended)::BIGINT AS reqs,
       coalesce(sum(filled) FILTER (days <= horizon_days), 0)::BIGINT AS filled_reqs,
       coalesce(product(1 - filled / waiting) FILTER (days <= horizon_days), 1) AS unfilled_probability
FROM (SELECT *, unnest([30, 60, 90, 180, 365]) AS horizon_days FROM steps)
GROUP BY 1, 2
