WITH span AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(search_date)), max(search_date), INTERVAL 1 MONTH))::DATE AS month
    FROM search_queries
), counted AS (
    SELECT area, month,
        (SELECT coalesce(sum(clicks), 0)::BIGINT FROM area_searches s
            WHERE s.area = a.area AND s.month = span.month AND is_brand) AS brand_clicks,
        (SELECT count(*) FROM salon_bookings b WHERE b.area = a.area AND b.month = span.month)
            AS bookings
    FROM areas a, span
)
SELECT *,
    brand_clicks / nullif(lag(brand_clicks) OVER (PARTITION BY area ORDER BY month), 0) - 1 AS mom,
    bookings / nullif(sum(bookings) OVER (PARTITION BY month), 0)
        - brand_clicks / nullif(sum(brand_clicks) OVER (PARTITION BY month), 0) AS brand_gap
FROM counted
