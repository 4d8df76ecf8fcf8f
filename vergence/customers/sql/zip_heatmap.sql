WITH mapped AS (
    SELECT place_code AS zip_prefix, city, lat, lng, count(*) AS customers,
        count(*) FILTER (customer_type = 'STARY') AS returning_customers,
        100 * avg((customer_type IS DISTINCT FROM 'STARY')::INT) AS new_pct,
        avg(if(orders_amount > 0, orders_amount, NULL)) AS aov, ad_targeted
    FROM customer_profiles JOIN places ON place_code = zip[:2] AND kind = 'zip_prefix'
    WHERE city <> '' AND lat IS NOT NULL AND lng IS NOT NULL
    GROUP BY ALL HAVING customers > 10
), ranked AS (
    SELECT *, (row_number() OVER (ORDER BY customers DESC, zip_prefix, city))::INT AS place
    FROM mapped
)
SELECT * EXCLUDE (ad_targeted, place), if(place <= 20, place, NULL) AS top_rank,
    ad_targeted IS NOT TRUE AS whitespace
FROM ranked
