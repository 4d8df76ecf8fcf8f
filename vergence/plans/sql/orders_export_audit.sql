WITH exported AS (
    SELECT order_number, count(*) AS n_rows,
        sum(try_cast(revenue AS DECIMAL(18, 2)))
            FILTER (regexp_full_match(revenue, '-?\d+(\.\d{1,2})?')) AS amount
    FROM phone_orders
    WHERE order_number <> '' AND coalesce(sale_team, '') NOT IN ('POS Praga CZ', 'eCommerce CZ')
    GROUP BY order_number
), stored AS (
    SELECT order_number, count(*) AS n_rows, sum(price) AS amount
    FROM domestic_lines WHERE order_number <> '' AND day BETWEEN '2023-01-01' AND '2026-03-31'
    GROUP BY order_number
)
SELECT order_number, coalesce(e.n_rows, 0) AS export_rows, coalesce(s.n_rows, 0) AS warehouse_lines,
    e.amount::DECIMAL(18, 2) AS export_revenue, s.amount::DECIMAL(18, 2) AS warehouse_revenue,
    (e.amount - s.amount)::DECIMAL(18, 2) AS difference,
    CASE WHEN warehouse_lines = 0 THEN 'export_only' WHEN export_rows = 0 THEN 'warehouse_only'
        WHEN difference IS NULL THEN 'no_amount' WHEN difference = 0 THEN 'equal'
        ELSE 'different' END AS status
FROM exported e FULL JOIN stored s USING (order_number)
