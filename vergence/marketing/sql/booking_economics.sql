WITH made AS (
    SELECT *, year(registered_on)::INT AS year,
        client_id IN (SELECT client_id FROM domestic_lines WHERE client_id <> '') AS has_bought
    FROM domestic_booked WHERE registered_on >= '2023-01-01'
), per_year AS (
    SELECT year, count(*) AS bookings, count(*) FILTER (status_post = 'done') AS done,
        count(*) FILTER (status_post = 'done' AND has_bought) AS matched_done,
        (SELECT coalesce(sum(cost), 0)::DOUBLE FROM ads
            WHERE report = 'campaign' AND year(report_date) = m.year) AS spend,
        (SELECT coalesce(sum(price), 0)::DECIMAL(18, 2)
            FROM domestic_lines SEMI JOIN made USING (client_id)
            WHERE client_id <> '' AND year(order_date) = m.year) AS matched_revenue
    FROM made m GROUP BY year
)
SELECT year, bookings, done / bookings AS done_rate, spend, spend / bookings AS cpa,
    matched_revenue, matched_revenue / bookings AS revenue_per_booking,
    revenue_per_booking - cpa AS margin,
    matched_revenue / nullif(matched_done, 0) AS revenue_per_done
FROM per_year
