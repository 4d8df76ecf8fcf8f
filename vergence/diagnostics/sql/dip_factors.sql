WITH affected AS (
    SELECT DISTINCT h.month, s.pos_code AS pos
    FROM history h, salons s JOIN salons shut ON shut.pos_code IN (s.pos_code, s.relocated_from)
    WHERE date_diff('month', shut.closed_date, h.month) BETWEEN 0 AND 12
), months AS (
    SELECT month,
        (SELECT count(*) FROM salon_bookings b WHERE b.month = h.month) AS bookings,
        (SELECT count(*) FROM salon_bookings b JOIN affected a USING (pos)
            WHERE a.month = h.month AND b.month = h.month) AS shut_now,
        (SELECT count(*) FROM salon_bookings b JOIN affected a USING (pos)
            WHERE a.month = h.month AND b.month = h.month - INTERVAL 1 YEAR) AS shut_before,
        (SELECT coalesce(sum(sessions), 0) FROM site_traffic
            WHERE channel = 'organic' AND date_trunc('month', traffic_date) = h.month) AS organic,
        (SELECT coalesce(sum(clicks), 0) FROM search_queries
            WHERE contains(lower(search_query), 'acme')
                AND date_trunc('month', search_date) = h.month) AS brand,
        cpm, cpc
    FROM history h LEFT JOIN (
        SELECT month, coalesce(sum(cost), 0) / nullif(sum(impressions), 0) * 1000 AS cpm,
            coalesce(sum(cost), 0) / nullif(sum(clicks), 0) AS cpc
        FROM ads WHERE platform = 'social' AND report = 'campaign' GROUP BY month
    ) USING (month)
), steps AS (
    SELECT month, bookings / nullif(lag(bookings) OVER (ORDER BY month), 0) AS step FROM months
), factors(month, factor, value, baseline) AS (
    SELECT month, 'bookings', bookings, lag(bookings, 12) OVER (ORDER BY month) FROM months
    UNION ALL SELECT month, 'closures', shut_now, if(month >= '2024-01-01', shut_before, NULL)
    FROM months
    UNION ALL SELECT month, 'seasonality', step,
        (SELECT avg(step) FROM steps e WHERE e.month < s.month AND month(e.month) = month(s.month))
    FROM steps s
    UNION ALL SELECT month, 'social_cpm', cpm, lag(cpm, 24) OVER (ORDER BY month) FROM months
    UNION ALL SELECT month, 'social_cpc', cpc, lag(cpc, 24) OVER (ORDER BY month) FROM months
    UNION ALL SELECT month, 'organic', organic,
        (SELECT min(organic) FROM months e WHERE e.month < m.month)
    FROM months m
    UNION ALL SELECT month, 'brand_search', brand, lag(brand) OVER (ORDER BY month) FROM months
)
SELECT *, value / nullif(baseline, 0) - 1 AS change,
    coalesce(if(factor LIKE 'social%', value > baseline, value < baseline), false) AS adverse
FROM factors
