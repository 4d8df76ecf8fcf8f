WITH recent AS (
    FROM activity WHERE day BETWEEN '2025-04-01' AND '2026-03-31'
), contributions (area, step, part, figure, in_total) AS (
    SELECT area, unnest([1, 2]), platform, unnest([impressions, clicks])::DECIMAL(30, 2), true
    FROM ads WHERE report = 'region' AND report_date BETWEEN '2025-04-01' AND '2026-03-31'
    UNION ALL
    SELECT area, 3, channel, sessions, true
    FROM site_traffic JOIN (SELECT DISTINCT city, area FROM salons) USING (city)
    WHERE traffic_date BETWEEN '2025-04-01' AND '2026-03-31'
    UNION ALL
    SELECT area, unnest([4, 5, 7]), customer_type, unnest([booking, is_done, amount]), true
    FROM recent
    UNION ALL
    SELECT area, 6, customer_type, count(DISTINCT order_number), customer_type IS NULL
    FROM recent GROUP BY area, ROLLUP (customer_type)
), stages (step, stage) AS (
    VALUES (1, 'impressions'), (2, 'clicks'), (3, 'sessions'), (4, 'bookings'), (5, 'done'),
        (6, 'orders'), (7, 'revenue')
)
SELECT area, step, stage, coalesce(sum(figure) FILTER (in_total), 0)::DOUBLE AS value,
    value / nullif(lag(value) OVER (PARTITION BY area ORDER BY step), 0) AS step_rate,
    if(step < 4, coalesce(sum(figure) FILTER (part = 'social'), 0), NULL)::DOUBLE AS social_value,
    if(step < 4, coalesce(sum(figure) FILTER (part = 'search'), 0), NULL)::DOUBLE AS search_value,
    if(step > 3, coalesce(sum(figure) FILTER (part = 'NOWY'), 0), NULL)::DOUBLE AS new_value
FROM (FROM areas, stages) LEFT JOIN contributions USING (area, step)
GROUP BY 1, 2, 3
