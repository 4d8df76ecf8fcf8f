WITH sales AS (
    SELECT area, avg(price) AS basket, count(*) AS sold, sum(price) AS revenue,
        count(*) FILTER (product_construction = 'Asfera') AS premium,
        count(*) FILTER (product_construction IN ('Asfera', 'Sfera')) AS graded,
        avg(price) FILTER (product_construction = 'Asfera')
            - avg(price) FILTER (product_construction = 'Sfera') AS upgrade
    FROM salon_lines
    WHERE is_glasses = 1 AND price IS NOT NULL AND day BETWEEN '2025-04-01' AND '2026-03-31'
    GROUP BY area
), exams AS (
    SELECT area, count(*) FILTER (status_post = 'done') / count(*) AS completion
    FROM salon_bookings WHERE day BETWEEN '2025-04-01' AND '2026-03-31' GROUP BY area
), levers AS (
    SELECT area, unnest(['basket', 'premium', 'completion']) AS lever,
        unnest([basket, premium / nullif(graded, 0), completion]) AS actual,
        unnest([sold, graded * upgrade, revenue / nullif(completion, 0)]) AS stake
    FROM areas LEFT JOIN sales USING (area) LEFT JOIN exams USING (area)
), impacts AS (
    SELECT area, lever, actual, max(actual) OVER (PARTITION BY lever) AS target,
        (target - actual) * stake AS impact
    FROM levers
)
SELECT *,
    (row_number() OVER (PARTITION BY area ORDER BY impact DESC NULLS LAST, lever))::INT AS priority
FROM impacts
