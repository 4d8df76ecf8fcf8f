WITH steps AS (
    SELECT client_id, pos AS from_pos,
        lead(pos) OVER (PARTITION BY client_id ORDER BY exam_at, pos) AS to_pos
    FROM (
        SELECT DISTINCT client_id, exam_at, pos FROM salon_bookings
        WHERE status_post = 'done' AND client_id <> ''
    )
)
SELECT from_pos, to_pos, count(*) AS moves, count(DISTINCT client_id) AS clients,
    count(*) / sum(count(*)) OVER (PARTITION BY from_pos) AS share
FROM steps WHERE to_pos IS NOT NULL GROUP BY 1, 2
