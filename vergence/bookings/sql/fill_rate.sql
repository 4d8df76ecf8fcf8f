WITH outlook AS (
    SELECT pos, 20 * count(*) AS room,
        (SELECT count(*) FROM salon_bookings b
            WHERE b.pos = o.pos AND b.day BETWEEN '2026-04-13' AND '2026-05-10'
                AND status_post IS DISTINCT FROM 'canceled') AS held
    FROM open_days o
    WHERE day BETWEEN '2026-04-13' AND '2026-05-10' AND isodow(day) < 7
    GROUP BY pos
)
SELECT level, scope, sum(held)::BIGINT AS planned, sum(room)::BIGINT AS capacity,
    planned / capacity AS fill_rate,
    CASE WHEN 10 * planned < 4 * capacity THEN 'red' WHEN 10 * planned > 6 * capacity THEN 'green'
        ELSE 'yellow' END AS band
FROM outlook JOIN scopes USING (pos)
WHERE level <> 'network' GROUP BY 1, 2
