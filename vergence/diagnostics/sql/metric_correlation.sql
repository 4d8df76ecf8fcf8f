WITH monthly AS (
    SELECT area, month, coalesce(sum(booking), 0)::DOUBLE AS bookings,
        coalesce(sum(is_canceled), 0)::DOUBLE AS canceled,
        coalesce(sum(amount), 0)::DOUBLE AS revenue,
        (SELECT coalesce(sum(cost), 0)::DOUBLE FROM ads a
            WHERE a.area = g.area AND a.month = g.month AND report = 'region') AS spend
    FROM (FROM areas, history) g LEFT JOIN activity USING (area, month) GROUP BY g.area, g.month
), series AS (
    FROM monthly UNPIVOT (value FOR metric IN (bookings, canceled, revenue, spend))
)
SELECT area, a.metric AS metric_a, b.metric AS metric_b, nullif(corr(a.value, b.value), 'NaN') AS r
FROM series a JOIN series b USING (area, month)
WHERE a.metric < b.metric GROUP BY ALL
