WITH markets AS (
    SELECT r.area, coalesce(sum(booking), 0)::DOUBLE AS bookings,
        sum(is_canceled) / nullif(bookings, 0) AS cancel_rate,
        coalesce(sum(amount), 0)::DOUBLE AS revenue,
        sum(pair_amount) / nullif(sum(pair), 0) AS aov,
        sum(premium) / nullif(sum(graded), 0) AS premium_share
    FROM areas r
    LEFT JOIN activity a ON a.area = r.area AND day BETWEEN '2025-04-01' AND '2026-03-31'
    GROUP BY r.area
), metrics AS (
    FROM markets UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (area))))
)
SELECT a.area AS area_a, b.area AS area_b, metric, a.value AS value_a, b.value AS value_b,
    a.value - b.value AS delta, delta / nullif(b.value, 0) AS relative_delta
FROM metrics a JOIN metrics b USING (metric)
WHERE a.area <> b.area
