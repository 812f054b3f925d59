-- Each requisition row once for every month end at which it is open.
SELECT m.month_start_date, m.month_end_date - r.open_date AS age, r.*
FROM requisition_months m
JOIN located_requisitions r
    ON m.month_end_date >= r.open_date AND m.month_end_date < coalesce(r.close_date, 'infinity')
