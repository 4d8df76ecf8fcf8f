WITH markets AS (
    SELECT r.area, coalesce(sum(booking), 0)::DOUBLE AS bookings,
        sum(is_canceled) / nullif(bookings, 0) AS cancel_rate,
        coalesce(sum(amount), 0)::DOUBLE AS revenue,
        sum(pair_amount) / nullif(sum(pair), 0) AS aov,
        sum(premium) / nullif(sum(graded), 0) AS premium_share
    FROM areas r
    LEFT JOIN activity a ON a.area = r.area AND day BETWEEN '2025-04-01' AND '2026-03-31'
    GROUP BY r.area
)
SELECT *, avg(value) OVER network AS network_mean,
    (value - network_mean) / nullif(stddev_samp(value) OVER network, 0) AS z,
    CASE WHEN z > 2 THEN 'high' WHEN z < -2 THEN 'low' END AS alert
FROM markets UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (area))))
WINDOW network AS (PARTITION BY metric)
