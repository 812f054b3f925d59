SELECT date_trunc('month', offer_date)::DATE AS month_start_date,
       count(*) AS offers_decided_in_month,
       count(*) FILTER (answer = 'ACCEPTED') AS offers_accepted_in_month,
       ((20000 * offers_accepted_in_month + count(*)) // (2 * count(*)) * 0.0001)::DECIMAL(10, 4)
           AS offer_accept_rate
FROM (SELECT offer_date, upper(rtrim(offer_status, ' ')) AS answer FROM fact_offer)
WHERE offer_date IS NOT NULL AND answer IN ('ACCEPTED', 'DECLINED')
GROUP BY 1
