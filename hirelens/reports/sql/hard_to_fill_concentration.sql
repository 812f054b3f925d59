SELECT month_start_date,
       specialty,
       count(*) AS open_reqs,
       count(*) FILTER (is_hard_to_fill) AS hard_to_fill_open_reqs,
       hard_to_fill_open_reqs / open_reqs AS share_of_specialty,
       hard_to_fill_open_reqs / nullif(sum(hard_to_fill_open_reqs) OVER (PARTITION BY month_start_date), 0)
           AS share_of_month
FROM open_requisitions
GROUP BY 1, 2
