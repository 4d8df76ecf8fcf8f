WITH mix AS (
    SELECT area, year(day)::INT AS year, age_group, sex,
        count(DISTINCT (pos, event_id)) FILTER (event_id IS NOT NULL) AS bookings,
        bookings / nullif(sum(bookings) OVER (PARTITION BY area, year), 0) AS share
    FROM salon_bookings JOIN adults USING (client_id)
    WHERE day >= '2023-01-01' AND age_group IS NOT NULL
    GROUP BY 1, 2, 3, 4
)
SELECT m.*, m.share - b.share AS share_change, m.bookings / nullif(b.bookings, 0) - 1 AS growth
FROM mix m LEFT JOIN mix b
    ON b.area = m.area AND b.age_group = m.age_group AND b.sex = m.sex AND b.year = m.year - 1
