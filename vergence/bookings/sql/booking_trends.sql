WITH series AS (
    SELECT level, scope, month, count(exam_at) AS bookings
    FROM (FROM scopes, history)
    LEFT JOIN open_months USING (pos, month)
    LEFT JOIN salon_bookings USING (pos, month)
    WHERE level <> 'salon' OR days_open > 0
    GROUP BY ALL
)
SELECT s.*, s.bookings / nullif(m.bookings, 0) - 1 AS mom,
    s.bookings / nullif(y.bookings, 0) - 1 AS yoy,
    avg(s.bookings) OVER (PARTITION BY s.level, s.scope, month(s.month))
        / nullif(avg(s.bookings) OVER (PARTITION BY s.level, s.scope), 0) AS seasonal_index
FROM series s
LEFT JOIN series m
    ON m.level = s.level AND m.scope = s.scope AND m.month = s.month - INTERVAL 1 MONTH
LEFT JOIN series y
    ON y.level = s.level AND y.scope = s.scope AND y.month = s.month - INTERVAL 1 YEAR
