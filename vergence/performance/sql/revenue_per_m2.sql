SELECT pos_code, month, sum(booking)::BIGINT AS bookings,
    sum(pair_amount)::DECIMAL(18, 2) AS glasses_revenue,
    glasses_revenue / nullif(m2_sala, 0) AS revenue_per_m2,
    bookings / nullif(m2_sala, 0) AS bookings_per_m2
FROM activity JOIN salons ON pos_code = pos
WHERE day >= '2023-01-01'
GROUP BY pos_code, month, m2_sala
