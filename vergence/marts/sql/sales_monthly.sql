WITH priced AS (
    SELECT *, coalesce(is_glasses = 1, false)::INT AS pair, if(pair = 1, price, NULL) AS pair_price
    FROM domestic_lines WHERE day >= '2023-01-01'
)
SELECT sale_team, city, month, count(*) AS order_lines,
    count(DISTINCT order_number) AS unique_orders,
    sum(price)::DECIMAL(18, 2) AS revenue_gross,
    sum(pair)::BIGINT AS glasses_lines,
    sum(pair_price)::DECIMAL(18, 2) AS glasses_revenue,
    if(glasses_lines = 0, 0, round_even(glasses_revenue::DOUBLE / glasses_lines * 100, 0) / 100)
        AS avg_order_value,
    sum(if(product_offer = 'Blue Block', pair_price, NULL))::DECIMAL(18, 2) AS blue_block_revenue,
    sum(if(product_offer = 'Relax', pair_price, NULL))::DECIMAL(18, 2) AS relax_revenue,
    sum(if(product_offer = 'Classic', pair_price, NULL))::DECIMAL(18, 2) AS classic_revenue,
    sum(if(product_offer = 'Sun', pair_price, NULL))::DECIMAL(18, 2) AS sun_revenue,
    sum(if(product_category = 'Zerówki', price, NULL))::DECIMAL(18, 2) AS zerowki_revenue,
    sum(if(product_category = 'Korekcja', price, NULL))::DECIMAL(18, 2) AS korekcja_revenue,
    sum(if(product_category = 'Progresywne', price, NULL))::DECIMAL(18, 2) AS progresywne_revenue,
    sum(if(product_construction = 'Asfera', pair, 0))::BIGINT AS asfera_count,
    sum(if(product_construction = 'Sfera', pair, 0))::BIGINT AS sfera_count,
    sum(if(product_construction = 'Asfera', pair_price, NULL))::DECIMAL(18, 2) AS asfera_revenue,
    sum(if(product_index = '1.5', pair, 0))::BIGINT AS index_15_count,
    sum(if(product_index = '1.6', pair, 0))::BIGINT AS index_16_count,
    sum(if(product_index IN ('1.67', '1.74'), pair, 0))::BIGINT AS index_premium_count
FROM priced LEFT JOIN salons ON pos_code = sale_team
GROUP BY 1, 2, 3
