SELECT month_start_date, count(age) AS open_reqs_month_end
FROM requisition_months
LEFT JOIN open_requisitions USING (month_start_date)
GROUP BY ALL
