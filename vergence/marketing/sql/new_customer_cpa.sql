WITH paid AS (
    SELECT area, sum(cost) AS cost FROM ads
    WHERE report = 'region' AND report_date BETWEEN '2025-04-01' AND '2026-03-31' GROUP BY area
), recent AS (
    SELECT *, (customer_type = 'NOWY')::INT AS is_new FROM activity
    WHERE day BETWEEN '2025-04-01' AND '2026-03-31'
)
SELECT area, coalesce(any_value(cost), 0)::DOUBLE AS spend,
    count(*) FILTER (booking = 1) AS bookings,
    count(*) FILTER (booking * is_new = 1) AS new_bookings,
    spend / nullif(new_bookings, 0) AS cpa_new, spend / nullif(bookings, 0) AS cpa_blended,
    sum(pair_amount * is_new) / nullif(sum(pair * is_new), 0) AS aov_new,
    aov_new / nullif(cpa_new, 0) AS roas
FROM areas LEFT JOIN paid USING (area) LEFT JOIN recent USING (area)
GROUP BY area
