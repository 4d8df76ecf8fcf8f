WITH mapped AS (
    SELECT radians(lat) AS phi, radians(lng) AS lam, count(*) AS people,
        count(*) FILTER (customer_type = 'STARY') AS returners
    FROM customer_profiles JOIN places ON place_code = zip[:2] AND kind = 'zip_prefix'
    WHERE city <> ''
    GROUP BY place_code, city, lat, lng HAVING people > 10
)
SELECT pos_code, radius_km, coalesce(sum(people), 0)::BIGINT AS customers,
    coalesce(sum(people - returners), 0)::BIGINT AS new_customers,
    coalesce(sum(returners), 0)::BIGINT AS returning_customers
FROM (SELECT *, unnest([5, 10, 20]) AS radius_km FROM salons WHERE lat + lng IS NOT NULL)
-- The spherical law of cosines.
LEFT JOIN mapped ON sin(phi) * sin(radians(lat))
    + cos(phi) * cos(radians(lat)) * cos(lam - radians(lng)) >= cos(radius_km / 6371)
GROUP BY 1, 2
