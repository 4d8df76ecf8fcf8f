WITH spelled AS (
    SELECT order_number, unnest([1, 2, 3]) AS spelling,
        md5(unnest([phone, short, '+48' || short])) AS client_id
    FROM (SELECT *, regexp_replace(phone, '^48(\d{9})$', '\1') AS short FROM phone_orders)
    WHERE phone <> '' AND order_number <> ''
        AND coalesce(sale_team, '') NOT IN ('POS Praga CZ', 'eCommerce CZ')
)
SELECT order_number, client_id, spelling
FROM spelled
WHERE client_id IN (SELECT client_id FROM domestic_booked WHERE exam_at IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY order_number ORDER BY spelling, client_id) = 1
