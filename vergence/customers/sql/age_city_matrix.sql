WITH cells AS (
    SELECT coalesce(market, 'TOTAL') AS area, year, age_group,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue, count(DISTINCT order_number) AS orders
    FROM (
        SELECT area AS market, year(day)::INT AS year, age_group, price, order_number
        FROM salon_lines JOIN adults USING (client_id)
        WHERE is_glasses = 1 AND day >= '2023-01-01' AND age_group IS NOT NULL
    )
    GROUP BY age_group, CUBE (market, year)
)
SELECT c.area, c.year, c.age_group, c.revenue,
    coalesce(round_even(
        1000 * c.revenue / nullif(sum(c.revenue) OVER (PARTITION BY c.area, c.year), 0), 0
    ) / 10, 0) AS pct,
    c.orders, coalesce(c.revenue / nullif(c.orders, 0), 0) AS aov,
    c.revenue / nullif(b.revenue, 0) - 1 AS revenue_yoy
FROM cells c
LEFT JOIN cells b ON b.area = c.area AND b.age_group = c.age_group AND b.year = c.year - 1
