WITH sound_requisitions AS (
    SELECT DISTINCT *, close_date - open_date AS days
    FROM fact_requisition
    WHERE (close_date < open_date OR (upper(rtrim(status, ' ')) = 'CLOSED' AND close_date IS NULL)) IS NOT TRUE
),
sound_offers AS (
    SELECT DISTINCT *, upper(rtrim(offer_status, ' ')) AS answer
    FROM fact_offer
    WHERE (time_to_accept_days < 0) IS NOT TRUE
      AND (application_id IS NULL OR application_id IN (SELECT application_id FROM fact_application))
),
sound_events AS (
    SELECT month_start_date, bool_and(days_in_previous_stage <= sla_days_target) AS met
    FROM measured_events
    WHERE application_id IS NULL OR application_id IN (SELECT application_id FROM fact_application)
    GROUP BY month_start_date, application_id, event_ts, from_stage, to_stage, event_type, actor_type, recruiter_id
),
compared AS (
    SELECT month_start_date,
           [open_reqs_month_end, avg_time_to_fill_days, offer_accept_rate, sla_compliance_rate] AS reported,
           [
               (
                   SELECT count(*)::DECIMAL(18, 4)
                   FROM sound_requisitions
                   WHERE last_day(h.month_start_date) >= open_date
                     AND last_day(h.month_start_date) < coalesce(close_date, 'infinity')
               ),
               (
                   SELECT (sign(sum(days)) * ((200 * abs(sum(days)) + count(days)) // nullif(2 * count(days), 0)) * 0.01)
                       ::DECIMAL(18, 4)
                   FROM sound_requisitions
                   WHERE date_trunc('month', close_date) = h.month_start_date
               ),
               (
                   SELECT (20000 * count(*) FILTER (answer = 'ACCEPTED') + count(*)) // nullif(2 * count(*), 0) * 0.0001
                   FROM sound_offers
                   WHERE date_trunc('month', offer_date) = h.month_start_date AND answer IN ('ACCEPTED', 'DECLINED')
               ),
               (
                   SELECT (20000 * count(*) FILTER (met) + count(*)) // nullif(2 * count(*), 0) * 0.0001
                   FROM sound_events e
                   WHERE e.month_start_date = h.month_start_date
               )
           ] AS cleaned
    FROM build_enterprise_health h
)
SELECT *, (cleaned_value - reported_value)::DECIMAL(18, 4) AS difference
FROM (
    SELECT month_start_date,
           unnest(['open_reqs_month_end', 'avg_time_to_fill_days', 'offer_accept_rate', 'sla_compliance_rate']) AS kpi,
           unnest(reported)::DECIMAL(18, 4) AS reported_value,
           unnest(cleaned)::DECIMAL(18, 4) AS cleaned_value
    FROM compared
)
