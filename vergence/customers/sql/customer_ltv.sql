WITH clients AS (
    SELECT client_id, count(DISTINCT order_number) AS orders,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS ltv
    FROM domestic_lines WHERE client_id <> '' GROUP BY ALL
), levels AS (
    SELECT avg(ltv) AS mean_ltv, quantile_cont(ltv::DOUBLE, 0.9) AS vip_threshold,
        quantile_cont(ltv::DOUBLE, 0.99) AS top1_threshold
    FROM clients
)
SELECT clients.*, ltv > vip_threshold::DECIMAL(24, 6) AS is_vip, levels.* FROM clients, levels
