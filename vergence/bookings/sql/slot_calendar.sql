WITH classed AS (
    SELECT pos, exam_at::DATE AS day, source,
        CASE WHEN slot_type = 'empty' THEN 'free' WHEN slot_type <> '' THEN 'blocked'
            WHEN status_post = 'canceled' THEN 'canceled' ELSE 'held' END AS state
    FROM slots
)
SELECT pos AS pos_code, day, count(*) FILTER (state = 'held') AS booked,
    count(*) FILTER (state = 'canceled') AS canceled,
    count(*) FILTER (state = 'free') AS empty_slots,
    count(*) FILTER (state = 'blocked') AS blocked_slots,
    count(*) FILTER (state = 'held' AND source = 'website') AS website,
    count(*) FILTER (state = 'held' AND source = 'showroom') AS showroom,
    count(*) FILTER (state = 'held' AND source = 'helpline') AS helpline,
    booked - website - showroom - helpline AS other_source
FROM open_days LEFT JOIN classed USING (pos, day)
WHERE day BETWEEN '2026-04-13' AND '2026-05-10'
GROUP BY 1, 2
