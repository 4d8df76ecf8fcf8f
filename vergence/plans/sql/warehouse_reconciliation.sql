WITH mart_rows AS (
    SELECT date_trunc('month', exam_at)::DATE AS month, pos, 1 AS booking, 0 AS amount
    FROM domestic_booked
    UNION ALL
    SELECT month, pos, 0, coalesce(price, 0) FROM domestic_lines
), marked AS (
    SELECT *, pos IN (SELECT pos_code FROM salons) AS in_city,
        pos IS NOT NULL AND year(month) <= 2026 AS in_raw
    FROM mart_rows WHERE month >= '2023-01-01'
)
SELECT month, sum(booking)::BIGINT AS mart_bookings,
    sum(if(in_city, booking, 0))::BIGINT AS city_bookings,
    sum(if(in_raw, booking, 0))::BIGINT AS raw_bookings,
    sum(amount)::DECIMAL(18, 2) AS mart_revenue,
    sum(if(in_city, amount, 0))::DECIMAL(18, 2) AS city_revenue,
    sum(if(in_raw, amount, 0))::DECIMAL(18, 2) AS raw_revenue,
    mart_bookings = raw_bookings AND mart_revenue = raw_revenue AS balanced
FROM marked GROUP BY month
