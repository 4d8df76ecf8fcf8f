WITH entries(section, member, pos, month, client_id, booking, amount) AS (
    SELECT 'total', 'ALL', pos, month, client_id, booking, amount FROM activity
    UNION ALL SELECT 'month', strftime(month, '%Y-%m'), pos, month, client_id, booking, amount
    FROM activity
    UNION ALL SELECT 'age', age_group, pos, month, client_id, booking, amount
    FROM activity JOIN adults USING (client_id) WHERE age_group IS NOT NULL AND booking + pair = 1
    UNION ALL SELECT attribute, label, pos, month, client_id, 0, price
    FROM glasses_traits WHERE attribute <> 'construction'
    UNION ALL SELECT 'model', product_name, pos, month, client_id, 0, price
    FROM salon_lines WHERE is_glasses = 1 AND product_name <> ''
), periods(period, first_month, last_month) AS (
    VALUES ('2024', DATE '2024-01-01', DATE '2024-12-01'), ('ALL', '2023-01-01', '9999-12-01'),
        ('CUSTOM', '2024-11-01', '2025-09-01')
), typed AS (
    SELECT *, 'TOTAL' AS customer_type FROM entries
    UNION ALL BY NAME
    FROM entries JOIN (
        SELECT DISTINCT client_id, customer_type FROM activity WHERE customer_type <> 'UNKNOWN'
    ) USING (client_id)
), members AS (
    SELECT level, scope, customer_type, period, section, member,
        count(*) FILTER (booking = 1) AS bookings, count(*) FILTER (booking = 0) AS lines,
        count(DISTINCT client_id) FILTER (booking = 0 AND client_id <> '') AS buyers,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue
    FROM typed JOIN scopes USING (pos) JOIN periods ON month BETWEEN first_month AND last_month
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER whole, 0) AS revenue_share
FROM members
WINDOW whole AS (PARTITION BY level, scope, customer_type, period, section)
QUALIFY section <> 'model' OR row_number() OVER (whole ORDER BY lines DESC, member) <= 10
