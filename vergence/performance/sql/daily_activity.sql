SELECT pos, day, area, sum(booking)::BIGINT AS bookings, sum(is_done)::BIGINT AS done,
    sum(is_canceled)::BIGINT AS canceled,
    count(*) FILTER (booking = 1 AND customer_type = 'NOWY') AS new_bookings,
    count(*) FILTER (booking = 1 AND customer_type = 'STARY') AS returning_bookings,
    sum(amount)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_number) AS orders,
    sum(pair)::BIGINT AS glasses
FROM activity WHERE day >= '2026-01-12' GROUP BY ALL
