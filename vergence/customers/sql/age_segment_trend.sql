SELECT area, age_group, month, sum(booking)::BIGINT AS bookings,
    sum(amount)::DECIMAL(18, 2) AS revenue, count(DISTINCT client_id) FILTER (pair = 1) AS buyers
FROM activity JOIN adults USING (client_id)
WHERE day >= '2023-01-01' AND booking + pair = 1 AND age_group IS NOT NULL
GROUP BY ALL
