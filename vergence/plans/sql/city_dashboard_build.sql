SELECT area, month, count(*) FILTER (booking = 1) AS bookings,
    count(*) FILTER (booking = 1 AND customer_type = 'NOWY') AS new_bookings,
    count(*) FILTER (booking = 1 AND customer_type = 'STARY') AS returning_bookings,
    coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue,
    sum(pair_amount) / nullif(sum(pair), 0) AS aov,
    sum(premium) / nullif(sum(graded), 0) AS premium_share,
    coalesce(any_value(cost), 0)::DOUBLE AS spend,
    spend / nullif(new_bookings, 0) AS cpa_new
FROM (FROM areas, history)
LEFT JOIN activity USING (area, month)
LEFT JOIN (
    SELECT area, month, sum(cost) AS cost FROM ads WHERE report = 'region' GROUP BY ALL
) USING (area, month)
GROUP BY area, month
