WITH centres AS (
    SELECT place_code AS zip_prefix, lat, lng FROM places
    WHERE kind = 'zip_prefix' AND isfinite(lat) AND isfinite(lng)
), homes AS (
    SELECT unique_id AS client_id, min(zip_prefix) AS zip_prefix
    FROM customer_profiles JOIN centres ON zip_prefix = left(zip, 2)
    WHERE unique_id <> '' GROUP BY unique_id
), districts AS (
    SELECT zip_prefix, count(DISTINCT client_id) AS buyers,
        coalesce(sum(price), 0)::DECIMAL(18, 2) AS revenue
    FROM domestic_lines JOIN homes USING (client_id)
    WHERE day BETWEEN '2025-04-01' AND '2026-03-31' GROUP BY zip_prefix
), nearest AS (
    SELECT zip_prefix, pos_code AS nearest_pos,
        2 * 6371 * asin(least(1, sqrt(sin(radians(s.lat - c.lat) / 2) ^ 2 + cos(radians(c.lat))
            * cos(radians(s.lat)) * sin(radians(s.lng - c.lng) / 2) ^ 2))) AS distance_km
    FROM centres c, salons s
    WHERE isfinite(s.lat) AND isfinite(s.lng) AND opened_date <= '2026-04-12'
        AND (closed_date IS NULL OR closed_date > '2026-04-12')
    QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY distance_km, pos_code) = 1
)
SELECT *, CASE WHEN distance_km > 20 THEN row_number() OVER (
        PARTITION BY distance_km > 20 ORDER BY revenue DESC, zip_prefix) END::INT AS expansion_rank
FROM districts LEFT JOIN nearest USING (zip_prefix)
