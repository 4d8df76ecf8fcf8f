SELECT pos, city, year(exam_at)::INT AS year, age_group, sex,
    count(DISTINCT event_id) AS bookings, count(*) FILTER (status_post = 'done') AS done
FROM booked JOIN adults USING (client_id) LEFT JOIN salons ON pos_code = pos
WHERE exam_at >= '2023-01-01' AND pos <> 'PRA' AND age_group IS NOT NULL
GROUP BY ALL
