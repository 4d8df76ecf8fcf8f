SELECT pos AS pos_code, month, count(exam_at) AS bookings, 520 * count(DISTINCT pos) AS capacity,
    bookings / capacity AS utilisation, bookings / (0.6::DOUBLE * capacity) AS target_attainment
FROM open_months LEFT JOIN salon_bookings USING (pos, month)
GROUP BY GROUPING SETS ((pos, month), (month))
