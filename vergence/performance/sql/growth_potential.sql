WITH markets AS (
    SELECT r.area, count(*) FILTER (booking = 1) AS bookings,
        (SELECT 520 * count(*) FROM open_months o WHERE o.area = r.area AND o.month >= '2025-04-01')
            AS capacity,
        sum(pair_amount) / nullif(sum(pair), 0) AS aov
    FROM areas r
    LEFT JOIN activity a ON a.area = r.area AND day BETWEEN '2025-04-01' AND '2026-03-31'
    GROUP BY r.area
)
SELECT *, (capacity - bookings) / nullif(capacity, 0) AS volume_headroom,
    (max(aov) OVER () - aov) / nullif(max(aov) OVER (), 0) AS aov_headroom,
    (volume_headroom + aov_headroom) / 2 AS growth_potential
FROM markets
