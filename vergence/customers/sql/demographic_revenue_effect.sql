WITH pairs AS (
    SELECT unnest([area, 'TOTAL']) AS area, year(day)::INT AS year, age_group, client_id,
        order_number, price
    FROM salon_lines JOIN adults USING (client_id)
    WHERE is_glasses = 1 AND day >= '2023-01-01' AND age_group IS NOT NULL
), cells AS (
    SELECT area, year, age_group, count(DISTINCT client_id) AS clients,
        count(DISTINCT order_number) AS orders, coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
        sum(orders) OVER (PARTITION BY area, year) AS all_orders
    FROM (SELECT DISTINCT area, year FROM pairs)
    CROSS JOIN unnest(['18-25', '26-35', '36-45', '46-55', '55+']) AS bands(age_group)
    LEFT JOIN pairs USING (area, year, age_group)
    GROUP BY area, year, age_group
), effects AS (
    SELECT c.*, (c.revenue - e.revenue)::DECIMAL(18, 2) AS revenue_change,
        e.revenue * (c.all_orders / nullif(e.all_orders, 0) - 1) AS volume,
        if(e.orders = 0, 0, c.revenue - c.orders * (e.revenue / e.orders)) AS basket
    FROM cells c
    LEFT JOIN cells e ON (e.area, e.year + 1, e.age_group) = (c.area, c.year, c.age_group)
)
SELECT area, year, age_group, clients, orders, revenue, revenue_change,
    round(volume, 6) AS volume_effect, if(volume IS NULL, NULL, round(basket, 6)) AS basket_effect,
    round(revenue_change - volume - basket, 6) AS shift_effect
FROM effects
