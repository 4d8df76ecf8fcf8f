SELECT level, scope,
    (row_number() OVER (whole ORDER BY count(*) DESC, product_name))::INT AS model_rank,
    product_name, count(*) AS units, coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
    avg(price) AS avg_price, units / sum(units) OVER whole AS unit_share,
    revenue / nullif(sum(revenue) OVER whole, 0) AS revenue_share
FROM salon_lines JOIN scopes USING (pos)
WHERE is_glasses = 1 AND product_name <> '' AND day BETWEEN '2025-04-01' AND '2026-03-31'
GROUP BY level, scope, product_name
WINDOW whole AS (PARTITION BY level, scope)
QUALIFY model_rank <= 10
