SELECT * FROM build_enterprise_health ORDER BY month_start_date DESC LIMIT 20
