WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS with_product
    FROM (
        SELECT DISTINCT order_number, product_name FROM domestic_lines
        WHERE order_number <> '' AND product_name <> ''
    )
)
SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS pair_orders,
    a.with_product AS orders_a, b.with_product AS orders_b,
    pair_orders / orders_a AS confidence_ab, pair_orders / orders_b AS confidence_ba,
    pair_orders * (SELECT count(DISTINCT order_number) FROM contents) / (orders_a * orders_b)
        AS lift
FROM contents a JOIN contents b USING (order_number)
WHERE a.product_name < b.product_name
GROUP BY 1, 2, 4, 5 HAVING pair_orders >= 3
