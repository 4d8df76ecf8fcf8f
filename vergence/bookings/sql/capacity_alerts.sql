WITH working AS (
    SELECT pos, area, 20 * count(*) AS room FROM open_days
    WHERE day BETWEEN '2026-04-13' AND '2026-05-10' AND isodow(day) < 7 GROUP BY ALL
), markets AS (
    SELECT area, (SELECT sum(room) FROM working o WHERE o.area = w.area) AS capacity,
        count(*) FILTER (exam_at::DATE BETWEEN '2026-04-13' AND '2026-05-10'
            AND status_post IS DISTINCT FROM 'canceled') AS planned,
        count(*) FILTER (registered_on BETWEEN '2026-04-06' AND '2026-04-12') AS this_week,
        count(*) FILTER (registered_on BETWEEN '2026-03-30' AND '2026-04-05') AS last_week
    FROM working w LEFT JOIN booked USING (pos) GROUP BY area
)
SELECT area, 'low_fill' AS alert, planned / capacity AS value,
    (capacity - planned)::BIGINT AS empty_slots
FROM markets WHERE 10 * planned < 4 * capacity
UNION ALL
SELECT area, 'high_fill', planned / capacity, NULL FROM markets WHERE 10 * planned > 8 * capacity
UNION ALL
SELECT area, 'velocity_drop', this_week / last_week - 1, NULL
FROM markets WHERE 10 * this_week < 8 * last_week
