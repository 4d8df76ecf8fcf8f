WITH monthly AS (
    SELECT area, month, month < '2026-03-01' AS is_point,
        (SELECT coalesce(sum(clicks), 0) FROM area_searches s
            WHERE s.area = r.area AND s.month = h.month AND is_brand) AS x,
        (SELECT count(*) FROM salon_bookings b
            WHERE b.area = r.area AND b.month = h.month + INTERVAL 1 MONTH) AS y
    FROM areas r, history h WHERE month >= '2024-01-01'
)
SELECT area, nullif(corr(y, x) FILTER (is_point), 'NaN') AS r,
    nullif(regr_slope(y, x) FILTER (is_point), 'NaN') AS slope,
    slope * (max(x) FILTER (month = '2026-03-01') - max(x) FILTER (month = '2026-02-01'))
        AS expected_change
FROM monthly GROUP BY area
