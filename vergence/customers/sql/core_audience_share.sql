WITH paired AS (
    SELECT *, (sex = 'female' AND age >= 25 AND age < 45)::INT AS core
    FROM activity JOIN adults USING (client_id)
    WHERE day >= '2023-01-01' AND booking + pair = 1
)
SELECT area, month, sum(booking)::BIGINT AS bookings, sum(amount)::DECIMAL(18, 2) AS revenue,
    sum(booking * core) / nullif(bookings, 0) AS core_booking_share,
    sum(amount * core) / nullif(revenue, 0) AS core_revenue_share
FROM paired GROUP BY 1, 2
