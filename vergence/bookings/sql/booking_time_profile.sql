SELECT pos, isodow(exam_at)::INT AS weekday, hour(exam_at)::INT AS hour, count(*) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY pos) AS share,
    count(*) FILTER (status_post = 'done') / count(*) AS done_rate
FROM salon_bookings WHERE day >= '2023-01-01' GROUP BY 1, 2, 3
