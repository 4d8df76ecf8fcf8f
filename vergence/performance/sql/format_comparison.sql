SELECT location_type, month, count(DISTINCT pos) AS active_salons,
    sum(booking)::BIGINT AS bookings, sum(amount)::DECIMAL(18, 2) AS revenue,
    sum(pair_amount) / nullif(sum(pair), 0) AS aov, revenue / active_salons AS revenue_per_salon
FROM activity JOIN salons ON pos_code = pos
WHERE day BETWEEN '2023-01-01' AND '2026-03-31'
GROUP BY GROUPING SETS ((location_type, month), (location_type))
