WITH business_names (attribute, value, business_name) AS (
    VALUES ('index', '1.5', 'Basic'), ('index', '1.6', 'Slim'), ('index', '1.67', 'Ultra-Slim'),
        ('index', '1.74', 'Invisible'), ('offer', 'Blue Block', 'Digital Protection'),
        ('offer', 'Relax', 'Comfort Vision'), ('offer', 'Classic', 'Essential'),
        ('power', 'Zero', 'Modowy'), ('power', 'Low', 'Lekka korekcja'),
        ('power', 'Medium', 'Poważna korekcja')
), traits AS (
    SELECT area, price,
        coalesce((
            SELECT max(p.customer_type) FROM customer_profiles p
            WHERE unique_id = client_id AND client_id <> '' AND p.customer_type IN ('NOWY', 'STARY')
        ), 'UNKNOWN') AS customer_type,
        unnest(['index', 'offer', 'coat', 'power']) AS attribute,
        unnest([product_index, product_offer, product_coat, product_power]) AS value
    FROM salon_lines WHERE is_glasses = 1 AND day >= '2023-01-01'
)
SELECT area, customer_type, attribute, value, coalesce(business_name, value) AS label,
    count(*) AS lines, coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY area, customer_type, attribute) AS share
FROM traits LEFT JOIN business_names USING (attribute, value)
GROUP BY 1, 2, 3, 4, 5
