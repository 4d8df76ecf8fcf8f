WITH working AS (
    FROM open_days WHERE day BETWEEN '2026-04-13' AND '2026-05-10' AND isodow(day) < 7
), markets AS (
    SELECT r.area, coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue,
        (SELECT coalesce(sum(price), 0) FROM salon_lines l
            WHERE l.area = r.area AND l.day BETWEEN '2024-04-01' AND '2025-03-31') AS earlier,
        count(*) FILTER (booking = 1) AS bookings,
        count(*) FILTER (booking = 1 AND customer_type = 'NOWY') AS new_bookings,
        count(*) FILTER (booking = 1 AND customer_type = 'STARY') AS returning_bookings,
        sum(pair_amount) / nullif(sum(pair), 0) AS aov,
        sum(premium) / nullif(sum(graded), 0) AS premium_share,
        (SELECT count(*) FROM salon_bookings b SEMI JOIN working USING (pos)
            WHERE b.area = r.area AND b.day BETWEEN '2026-04-13' AND '2026-05-10'
                AND status_post IS DISTINCT FROM 'canceled')
            / (SELECT 20 * nullif(count(*), 0) FROM working w WHERE w.area = r.area) AS fill_rate,
        (SELECT coalesce(sum(clicks), 0)::BIGINT FROM area_searches s
            WHERE s.area = r.area AND is_brand
                AND search_date BETWEEN '2025-04-01' AND '2026-03-31') AS brand_clicks,
        (SELECT sum(clicks) FROM area_searches s
            WHERE s.area = r.area AND is_brand
                AND search_date BETWEEN '2024-04-01' AND '2025-03-31') AS earlier_clicks
    FROM areas r
    LEFT JOIN activity a ON a.area = r.area AND day BETWEEN '2025-04-01' AND '2026-03-31'
    GROUP BY r.area
)
SELECT area, revenue, revenue / nullif(earlier, 0) - 1 AS revenue_yoy, bookings, new_bookings,
    returning_bookings, aov, premium_share, fill_rate, brand_clicks,
    brand_clicks / nullif(earlier_clicks, 0) - 1 AS brand_yoy,
    CASE WHEN revenue > 0 AND revenue = max(revenue) OVER () THEN 'top'
        WHEN revenue > earlier THEN 'growing' WHEN revenue < earlier THEN 'declining'
        ELSE 'flat' END AS status
FROM markets
