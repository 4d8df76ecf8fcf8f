WITH dated AS (
    SELECT year(registered_on) AS year, 1 AS booking FROM domestic_booked
    UNION ALL BY NAME
    SELECT year(report_date) AS year, platform, cost FROM ads WHERE report = 'campaign'
)
SELECT coalesce(year::TEXT, 'ALL') AS period, count(booking) AS bookings,
    coalesce(sum(cost) FILTER (platform = 'social'), 0)::DECIMAL(18, 6) AS social_spend,
    coalesce(sum(cost) FILTER (platform = 'search'), 0)::DECIMAL(18, 6) AS search_spend,
    coalesce(sum(cost), 0)::DECIMAL(18, 6) AS spend, spend / nullif(bookings, 0) AS cpa
FROM dated WHERE year >= 2023 GROUP BY ROLLUP (year) HAVING count(*) > 0
