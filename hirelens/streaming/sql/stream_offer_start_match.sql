SELECT o.offer_id,
       o.application_id,
       o.offer_date,
       h.hire_id,
       h.start_date,
       (h.start_date - o.proposed_start_date)::INT AS start_delay_days
FROM fact_offer o
LEFT JOIN fact_hire_hris h
    ON h.application_id = o.application_id AND h.start_date - o.offer_date BETWEEN 0 AND 180
WHERE o.offer_date IS NOT NULL AND upper(rtrim(o.offer_status, ' ')) = 'ACCEPTED'
