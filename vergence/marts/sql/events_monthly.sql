SELECT pos, city, date_trunc('month', exam_at)::DATE AS month, count(*) AS total,
    count(*) FILTER (status_post = 'done') AS done,
    count(*) FILTER (status_post = 'canceled') AS canceled,
    count(*) FILTER (status_post = 'absent') AS absent,
    count(*) FILTER (source = 'website') AS source_website,
    count(*) FILTER (source = 'showroom') AS source_showroom,
    count(*) FILTER (source = 'helpline') AS source_helpline,
    count(*) FILTER (source = 'docplanner') AS source_docplanner,
    round_even(done / total * 10000, 0) / 10000 AS done_rate,
    round_even(canceled / total * 10000, 0) / 10000 AS cancel_rate
FROM domestic_booked LEFT JOIN salons ON pos_code = pos
WHERE exam_at >= '2023-01-01'
GROUP BY 1, 2, 3
