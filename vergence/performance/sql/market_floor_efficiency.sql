WITH measured AS (
    SELECT o.*, m2_sala FROM open_months o JOIN salons ON pos_code = pos
    WHERE month >= '2025-04-01' AND m2_sala > 0 AND isfinite(m2_sala)
), markets AS (
    SELECT area,
        (SELECT coalesce(sum(m2_sala), 0) FROM measured m WHERE m.area = r.area) AS m2_months,
        (SELECT count(*) FROM salon_bookings b SEMI JOIN measured USING (pos, month)
            WHERE b.area = r.area) AS bookings,
        (SELECT coalesce(sum(price), 0) FROM salon_lines l SEMI JOIN measured USING (pos, month)
            WHERE l.area = r.area AND is_glasses = 1)::DECIMAL(18, 2) AS glasses_revenue
    FROM areas r
)
SELECT *, glasses_revenue / nullif(m2_months, 0) AS revenue_per_m2,
    bookings / nullif(m2_months, 0) AS bookings_per_m2,
    (SELECT coalesce(sum(cost), 0) FROM ads a WHERE a.area = m.area AND report = 'region'
        AND report_date BETWEEN '2025-04-01' AND '2026-03-31')::DOUBLE AS spend
FROM markets m
