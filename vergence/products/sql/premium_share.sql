SELECT level, scope, date_trunc('quarter', day)::DATE AS quarter,
    count(*) FILTER (product_construction = 'Asfera') AS premium_lines,
    count(*) - premium_lines AS standard_lines, premium_lines / count(*) AS premium_share,
    avg(price) FILTER (product_construction = 'Asfera') AS premium_price,
    avg(price) FILTER (product_construction = 'Sfera') AS standard_price
FROM salon_lines JOIN scopes USING (pos)
WHERE is_glasses = 1 AND day >= '2023-01-01' AND product_construction IN ('Asfera', 'Sfera')
GROUP BY 1, 2, 3
