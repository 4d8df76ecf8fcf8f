SELECT city, try_cast(floor(orders_frequency) AS BIGINT) AS bucket, count(*) AS customers,
    count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM customer_profiles WHERE city <> '' GROUP BY 1, 2
