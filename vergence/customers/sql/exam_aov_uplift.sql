WITH clients AS (
    SELECT client_id FROM domestic_booked WHERE exam_at IS NOT NULL AND client_id IS NOT NULL
), marked AS (
    SELECT order_year, revenue::DECIMAL(18, 2) AS amount,
        md5(phone) IN (FROM clients) OR md5(short) IN (FROM clients)
            OR md5('+48' || short) IN (FROM clients) AS with_exam
    FROM (SELECT *, regexp_replace(phone, '^48(\d{9})$', '\1') AS short FROM phone_orders)
    WHERE phone <> '' AND regexp_full_match(revenue, '-?\d+(\.\d{1,2})?')
        AND coalesce(sale_team, '') NOT IN ('POS Praga CZ', 'eCommerce CZ')
)
SELECT if(grouping(order_year) = 1, 'ALL', order_year) AS period,
    count(*) FILTER (with_exam) AS orders_with, count(*) FILTER (NOT with_exam) AS orders_without,
    avg(amount) FILTER (with_exam) AS aov_with, avg(amount) FILTER (NOT with_exam) AS aov_without,
    aov_with / nullif(aov_without, 0) - 1 AS uplift
FROM marked GROUP BY ROLLUP (order_year)
HAVING grouping(order_year) = 1 OR regexp_full_match(order_year, '\d{4}')
