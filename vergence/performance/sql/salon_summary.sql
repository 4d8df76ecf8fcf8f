SELECT pos_code, s.area, location_type, count(*) FILTER (booking = 1) AS bookings,
    count(DISTINCT client_id) FILTER (booking = 1 AND client_id <> '') AS clients,
    sum(is_done) / nullif(bookings, 0) AS done_rate,
    sum(is_canceled) / nullif(bookings, 0) AS cancel_rate,
    count(*) FILTER (booking = 1 AND day BETWEEN '2025-04-01' AND '2026-03-31')
        AS bookings_last_12m,
    sum(if(day BETWEEN '2025-04-01' AND '2026-03-31', amount, 0))::DECIMAL(18, 2)
        AS revenue_last_12m
FROM salons s LEFT JOIN activity ON pos = pos_code AND day >= '2023-01-01'
GROUP BY 1, 2, 3
