WITH periods (period, first_month, last_month) AS (
    VALUES ('3M', DATE '2026-01-01', DATE '2026-03-01'), ('6M', '2025-10-01', '2026-03-01'),
        ('12M', '2025-04-01', '2026-03-01'), ('YTD', '2026-01-01', '2026-04-01'),
        ('2025', '2025-01-01', '2025-12-01')
), choices AS (
    FROM scopes, periods, unnest(['TOTAL', 'NOWY', 'STARY']) AS types (customer_type),
        unnest([0, 1]) AS shifts (years_back)
), figures AS (
    SELECT level, scope, period, c.customer_type, years_back,
        coalesce(sum(amount), 0)::DECIMAL(18, 2) AS revenue,
        count(*) FILTER (booking = 1) AS bookings,
        count(*) FILTER (booking = 1 AND a.customer_type = 'NOWY') / nullif(bookings, 0)
            AS new_share,
        sum(pair_amount) / nullif(sum(pair), 0) AS aov,
        sum(premium) / nullif(sum(graded), 0) AS premium_share
    FROM choices c LEFT JOIN activity a
        ON a.pos = c.pos AND c.customer_type IN ('TOTAL', a.customer_type)
        AND a.month + to_years(years_back) BETWEEN first_month AND last_month
    GROUP BY 1, 2, 3, 4, 5
)
SELECT n.* EXCLUDE (years_back), n.revenue / nullif(b.revenue, 0) - 1 AS revenue_yoy,
    n.bookings / nullif(b.bookings, 0) - 1 AS bookings_yoy,
    n.aov / nullif(b.aov, 0) - 1 AS aov_yoy, n.premium_share - b.premium_share AS premium_change
FROM figures n JOIN figures b USING (level, scope, period, customer_type)
WHERE n.years_back = 0 AND b.years_back = 1
