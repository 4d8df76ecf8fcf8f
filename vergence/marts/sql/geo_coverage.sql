SELECT zip[:2] AS zip_prefix, city, count(*) AS customers,
    count(if(customer_type = 'STARY', 1, NULL)) AS returning_customers,
    avg(if(orders_amount > 0, orders_amount, NULL)) AS avg_order_value
FROM customer_profiles
WHERE zip <> '' AND city <> ''
GROUP BY ALL
HAVING customers >= 5
