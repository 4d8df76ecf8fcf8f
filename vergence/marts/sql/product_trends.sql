SELECT pos, city, date_trunc('quarter', day)::DATE AS quarter, product_name, count(*) AS qty,
    sum(price)::DECIMAL(18, 2) AS revenue,
    -- Halves go away from zero, in whole-number arithmetic.
    sign(revenue) * (((200 * abs(revenue))::BIGINT + count(price))
        // nullif(2 * count(price), 0)) / 100 AS avg_price
FROM domestic_lines LEFT JOIN salons ON pos_code = pos
WHERE is_glasses = 1 AND day >= '2023-01-01' AND product_name <> '' AND pos IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING qty >= 3
