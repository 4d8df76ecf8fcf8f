WITH monthly AS (
    SELECT area, month, date_diff('month', DATE '2023-01-01', month) AS t,
        (SELECT count(*) FROM salon_bookings b
            WHERE r.area IN (b.area, 'ALL') AND b.month = h.month) AS n
    FROM (FROM areas UNION SELECT 'ALL') r, history h
), fits AS (
    SELECT area, regr_slope(n, t) AS slope, regr_intercept(n, t) AS intercept
    FROM monthly GROUP BY area
)
SELECT area, range::DATE AS month,
    intercept + slope * date_diff('month', DATE '2023-01-01', range) AS trend,
    avg(n - intercept - slope * t) AS seasonal, trend + seasonal AS forecast
FROM monthly m JOIN fits USING (area)
JOIN range(DATE '2026-04-01', DATE '2027-04-01', INTERVAL 1 MONTH) ON month(range) = month(m.month)
GROUP BY area, range, intercept, slope
