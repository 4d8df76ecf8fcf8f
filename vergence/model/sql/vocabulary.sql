-- Terms that the reports' definitions share.
WITH slots AS (
    -- Date text is valid if it is written exactly as its parsed value would be.
    SELECT *,
        CASE WHEN strftime(try_strptime(exam_datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            = exam_datetime THEN try_cast(exam_datetime AS TIMESTAMP) END AS exam_at,
        CASE WHEN strftime(try_cast(registration_datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            = registration_datetime
            THEN try_cast(registration_datetime AS TIMESTAMP) END AS registered_at,
        CASE WHEN strftime(try_cast(registration_date AS DATE), '%Y-%m-%d') = registration_date
            THEN try_cast(registration_date AS DATE) END AS registered_on
    FROM visits
), booked AS (
    SELECT * FROM slots WHERE coalesce(slot_type, '') = ''
), domestic_booked AS (
    SELECT * FROM booked WHERE pos IS DISTINCT FROM 'PRA'
), salon_bookings AS (
    SELECT b.*, s.area, exam_at::DATE AS day, date_trunc('month', exam_at)::DATE AS month
    FROM booked b JOIN salons s ON s.pos_code = b.pos
    WHERE exam_at IS NOT NULL
), sale_lines AS (
    SELECT *, product_price_gross_in_pln AS price, client_unique_id AS client_id, sale_team AS pos,
        order_date AS day, date_trunc('month', order_date)::DATE AS month
    FROM order_lines
), domestic_lines AS (
    SELECT * FROM sale_lines WHERE coalesce(sale_team, '') NOT IN ('eCZ', 'PRA')
), salon_lines AS (
    SELECT l.*, s.area FROM sale_lines l JOIN salons s ON s.pos_code = l.pos
), glasses_traits AS (
    -- Each pair of glasses under every attribute, with the business name of its value.
    SELECT t.*, coalesce(label, value) AS label
    FROM (
        SELECT pos, day, month, client_id, price,
            unnest(['index', 'offer', 'coat', 'power', 'construction']) AS attribute,
            unnest([product_index, product_offer, product_coat, product_power,
                product_construction]) AS value
        FROM salon_lines WHERE is_glasses = 1
    ) t LEFT JOIN (
        VALUES ('index', '1.5', 'Basic'), ('index', '1.6', 'Slim'), ('index', '1.67', 'Ultra-Slim'),
            ('index', '1.74', 'Invisible'), ('offer', 'Blue Block', 'Digital Protection'),
            ('offer', 'Relax', 'Comfort Vision'), ('offer', 'Classic', 'Essential'),
            ('power', 'Zero', 'Modowy'), ('power', 'Low', 'Lekka korekcja'),
            ('power', 'Medium', 'Poważna korekcja'), ('construction', 'Sfera', 'Standard'),
            ('construction', 'Asfera', 'Premium konstrukcja')
    ) names(attribute, value, label) USING (attribute, value)
), activity AS (
    -- Bookings and sale lines at salons, with additive measures and the client's type.
    SELECT pos, area, day, month, client_id, order_number,
        coalesce(is_booking, 0) AS booking,
        coalesce(status_post = 'done', false)::INT AS is_done,
        coalesce(status_post = 'canceled', false)::INT AS is_canceled,
        coalesce(price, 0) AS amount,
        coalesce(is_glasses = 1, false)::INT AS pair,
        amount * pair AS pair_amount,
        coalesce(product_construction = 'Asfera', false)::INT * pair AS premium,
        coalesce(product_construction IN ('Asfera', 'Sfera'), false)::INT * pair AS graded,
        coalesce((
            SELECT max(p.customer_type) FROM customer_profiles p
            WHERE p.unique_id = client_id AND client_id <> ''
                AND p.customer_type IN ('NOWY', 'STARY')
        ), 'UNKNOWN') AS customer_type
    FROM (
        SELECT pos, area, day, month, client_id, status_post, 1 AS is_booking FROM salon_bookings
        UNION ALL BY NAME
        SELECT * FROM salon_lines
    )
), adults AS (
    SELECT unique_id AS client_id, age, sex,
        CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55'
            WHEN age > 55 THEN '55+' END AS age_group
    FROM customer_profiles
    WHERE unique_id <> '' AND age BETWEEN 18 AND 80 AND sex IN ('female', 'male')
), ads AS (
    SELECT a.*, p.area, date_trunc('month', report_date)::DATE AS month,
        coalesce(spend, cost_micros * 0.000001)::DECIMAL(18, 6) AS cost
    FROM ad_reports a LEFT JOIN places p ON p.place_code = a.region_code
), areas AS (
    SELECT DISTINCT area FROM salons
), area_searches AS (
    SELECT a.area, q.*, date_trunc('month', search_date)::DATE AS month,
        contains(translate(lower(search_query), 'ąćęłńóśźż', 'acelnoszz'), 'acme') AS is_brand
    FROM search_queries q, areas a
    WHERE EXISTS (
        SELECT 1 FROM salons s
        WHERE s.area = a.area AND contains(
            translate(lower(search_query), 'ąćęłńóśźż', 'acelnoszz'),
            translate(lower(s.city), 'ąćęłńóśźż', 'acelnoszz'))
    )
), scopes AS (
    SELECT 'network' AS level, 'ALL' AS scope, pos_code AS pos FROM salons
    UNION ALL SELECT 'area', area, pos_code FROM salons
    UNION ALL SELECT 'salon', pos_code, pos_code FROM salons
), history AS (
    SELECT range::DATE AS month FROM range(DATE '2023-01-01', DATE '2026-04-01', INTERVAL 1 MONTH)
), open_days AS (
    SELECT pos_code AS pos, area, range::DATE AS day, date_trunc('month', range)::DATE AS month
    FROM salons, range(DATE '2023-01-01', DATE '2026-06-01', INTERVAL 1 DAY)
    WHERE range >= opened_date AND (closed_date IS NULL OR range < closed_date)
), open_months AS (
    SELECT pos, area, month, count(*) AS days_open
    FROM open_days JOIN history USING (month) GROUP BY ALL
)
