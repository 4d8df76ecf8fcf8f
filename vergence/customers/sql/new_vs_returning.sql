SELECT area, month, customer_type, sum(booking)::BIGINT AS bookings,
    sum(amount)::DECIMAL(18, 2) AS revenue, sum(pair_amount) / nullif(sum(pair), 0) AS aov,
    bookings / nullif(sum(bookings) OVER (PARTITION BY area, month), 0) AS booking_share,
    revenue / nullif(sum(revenue) OVER (PARTITION BY area, month), 0) AS revenue_share
FROM activity WHERE day >= '2023-01-01' GROUP BY 1, 2, 3
