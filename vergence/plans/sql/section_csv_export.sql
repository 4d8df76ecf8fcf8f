SELECT area, year(day)::INT AS year, product_name, count(*) AS units,
    coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
FROM salon_lines
WHERE is_glasses = 1 AND product_name <> '' AND day >= '2023-01-01'
GROUP BY ALL
