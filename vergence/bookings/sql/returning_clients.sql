WITH per_client AS (
    SELECT count(DISTINCT event_id) AS exams FROM domestic_booked
    WHERE exam_at IS NOT NULL AND status_post = 'done' AND client_id <> '' AND event_id IS NOT NULL
    GROUP BY client_id
)
SELECT exams, count(*) AS clients, count(*) / (SELECT count(*) FROM per_client) AS share,
    (SELECT avg((o.exams > c.exams)::INT) FROM per_client o) AS share_above
FROM per_client c GROUP BY exams
