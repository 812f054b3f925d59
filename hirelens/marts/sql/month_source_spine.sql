SELECT DISTINCT month_start_date, source_id FROM credited_outcomes
