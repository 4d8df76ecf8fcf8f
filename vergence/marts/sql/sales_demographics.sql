SELECT pos, city, year(day)::INT AS year, age_group, sex, count(DISTINCT order_number) AS orders,
    round_even(sum(price)::DOUBLE / nullif(count(price), 0) * 100, 0) / 100 AS avg_price,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS total_revenue
FROM domestic_lines JOIN adults USING (client_id) LEFT JOIN salons ON pos_code = pos
WHERE is_glasses = 1 AND day >= '2023-01-01' AND pos IS NOT NULL AND age_group IS NOT NULL
GROUP BY ALL
