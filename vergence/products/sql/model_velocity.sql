WITH ranked AS (
    SELECT area, date_trunc('quarter', day)::DATE AS quarter, product_name, count(*) AS units,
        (rank() OVER (PARTITION BY area, quarter ORDER BY units DESC))::INT AS model_rank
    FROM salon_lines
    WHERE is_glasses = 1 AND product_name <> '' AND day BETWEEN '2023-01-01' AND '2026-03-31'
    GROUP BY 1, 2, 3
), leaders AS (
    -- Consecutive quarters in the lead have the same reign number.
    SELECT *, date_diff('quarter', DATE '2023-01-01', quarter)
        - row_number() OVER (PARTITION BY area, product_name ORDER BY quarter) AS reign
    FROM ranked WHERE model_rank = 1
), reigns AS (
    SELECT area, quarter, product_name,
        row_number() OVER (PARTITION BY area, product_name, reign ORDER BY quarter) AS streak
    FROM leaders
)
SELECT r.*, b.model_rank AS previous_rank,
    CASE sign(r.units - b.units) WHEN 1 THEN 'rising' WHEN -1 THEN 'falling' WHEN 0 THEN 'flat'
        ELSE 'new' END AS trend,
    coalesce(streak, 0)::INT AS leader_streak
FROM ranked r
LEFT JOIN reigns USING (area, quarter, product_name)
LEFT JOIN ranked b ON b.area = r.area AND b.product_name = r.product_name
    AND b.quarter = r.quarter - INTERVAL 3 MONTH
