WITH monthly AS (
    SELECT pos AS pos_code, month, coalesce(sum(booking), 0)::DOUBLE AS bookings,
        coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM open_months LEFT JOIN activity USING (pos, month)
    WHERE days_open = day(last_day(month)) GROUP BY 1, 2
)
SELECT pos_code, metric, month, value,
    (value - avg(value) OVER own) / nullif(stddev_samp(value) OVER own, 0) AS z,
    coalesce(abs(z) > 2, false) AS anomaly
FROM monthly UNPIVOT (value FOR metric IN (bookings, revenue))
WINDOW own AS (PARTITION BY pos_code, metric)
