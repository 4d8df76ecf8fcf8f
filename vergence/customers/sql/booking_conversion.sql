WITH spelled AS (
    SELECT order_year, md5(unnest([phone, short, '+48' || short])) AS client_id
    FROM (SELECT *, regexp_replace(phone, '^48(\d{9})$', '\1') AS short FROM phone_orders)
    WHERE phone <> '' AND coalesce(sale_team, '') NOT IN ('POS Praga CZ', 'eCommerce CZ')
), marked AS (
    SELECT client_id, year(exam_at)::INT AS year,
        EXISTS (FROM spelled s WHERE s.client_id = b.client_id) AS has_order,
        EXISTS (FROM spelled s WHERE s.client_id = b.client_id AND order_year = year(exam_at)::TEXT)
            AS converted
    FROM domestic_booked b WHERE exam_at >= '2023-01-01'
)
SELECT year, count(*) AS bookings, count(*) FILTER (has_order) AS matched_bookings,
    matched_bookings / bookings AS match_rate,
    count(DISTINCT client_id) FILTER (has_order) AS matched_clients,
    count(DISTINCT client_id) FILTER (converted) AS converted_clients,
    converted_clients / nullif(matched_clients, 0) AS conversion
FROM marked GROUP BY year
