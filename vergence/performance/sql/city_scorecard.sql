WITH recent AS (
    FROM activity WHERE day BETWEEN '2025-04-01' AND '2026-03-31'
), recent_searches AS (
    FROM area_searches WHERE search_date BETWEEN '2025-04-01' AND '2026-03-31'
), buyers AS (
    SELECT area, count(DISTINCT day) AS order_days FROM recent
    WHERE booking = 0 AND client_id <> '' GROUP BY area, client_id
), totals AS (
    SELECT area, coalesce(sum(booking), 0)::DOUBLE AS volume,
        sum(pair_amount) / nullif(sum(pair), 0) AS aov,
        sum(premium) / nullif(sum(graded), 0) AS premium
    FROM areas LEFT JOIN recent USING (area) GROUP BY area
), markets AS (
    SELECT *,
        volume / (SELECT nullif(count(*), 0) FROM salon_bookings b
            WHERE b.area = t.area AND day BETWEEN '2024-04-01' AND '2025-03-31') AS growth,
        (SELECT avg((order_days > 1)::INT) FROM buyers b WHERE b.area = t.area) AS retention,
        (SELECT coalesce(sum(cost), 0) FROM ads a WHERE a.area = t.area AND report = 'region'
            AND report_date BETWEEN '2025-04-01' AND '2026-03-31') / nullif(volume, 0) AS cpa,
        (SELECT coalesce(sum(clicks), 0)::DOUBLE FROM recent_searches s
            WHERE s.area = t.area AND is_brand) AS brand,
        (SELECT coalesce(sum(clicks), 0)::DOUBLE FROM recent_searches s
            WHERE s.area = t.area AND NOT is_brand) AS organic
    FROM totals t
)
SELECT *, avg(value) OVER network AS network_mean,
    if(metric = 'cpa', network_mean / nullif(value, 0), value / nullif(network_mean, 0)) AS score,
    (value - network_mean) / nullif(stddev_samp(value) OVER network, 0) AS z
FROM markets UNPIVOT INCLUDE NULLS (value FOR metric IN (COLUMNS(* EXCLUDE (area))))
WINDOW network AS (PARTITION BY metric)
