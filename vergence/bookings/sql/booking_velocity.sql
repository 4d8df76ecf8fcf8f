WITH aged AS (
    SELECT a.area, range::DATE AS day, day - registered_on AS age
    FROM (FROM areas, range(DATE '2023-01-01', DATE '2026-04-13', INTERVAL 1 DAY)) a
    LEFT JOIN (booked JOIN salons s ON pos_code = pos)
        ON s.area = a.area AND registered_on BETWEEN range::DATE - 29 AND range::DATE
)
SELECT area, day, count(*) FILTER (age = 0) AS registered, count(*) FILTER (age < 7) AS last_7,
    count(*) FILTER (age < 14) AS last_14, count(age) AS last_30,
    last_7 / nullif(last_14 - last_7, 0) - 1 AS wow_change
FROM aged GROUP BY 1, 2
