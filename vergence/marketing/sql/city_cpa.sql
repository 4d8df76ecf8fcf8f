WITH recent AS (
    FROM salon_bookings WHERE day BETWEEN '2025-04-01' AND '2026-03-31'
), scaling AS (
    SELECT coalesce(coalesce(sum(cost) FILTER (report = 'campaign'), 0)
        / nullif(sum(cost) FILTER (report = 'region'), 0), 1) AS factor
    FROM ads WHERE platform = 'social'
), markets AS (
    SELECT area, (SELECT count(*) FROM recent b WHERE b.area = r.area) AS bookings,
        (SELECT coalesce(sum(cost * if(platform = 'social', factor, 1)), 0)
            FROM ads a SEMI JOIN recent USING (area, month), scaling
            WHERE a.area = r.area AND report = 'region') AS spend
    FROM areas r
)
SELECT *, coalesce(spend / nullif(bookings, 0), 0) AS cpa,
    bookings / nullif(sum(bookings) OVER (), 0)
        / nullif(spend / nullif(sum(spend) OVER (), 0), 0) AS efficiency
FROM markets
