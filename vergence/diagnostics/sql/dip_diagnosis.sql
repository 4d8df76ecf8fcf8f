WITH inputs (dimension, member, month, amount, impressions) AS (
    SELECT unnest(['salon', 'source', 'status']), unnest([pos, source, status_post]), month, 1, 0
    FROM salon_bookings
    UNION ALL
    SELECT unnest(['campaign', 'cpm']), unnest([campaign_id::TEXT, platform]), month, cost,
        impressions
    FROM ads WHERE report = 'campaign'
    UNION ALL
    SELECT 'channel', channel, date_trunc('month', traffic_date)::DATE, sessions, 0
    FROM site_traffic
), compared (slot, month) AS (
    VALUES (1, DATE '2025-09-01'), (2, '2025-08-01'), (3, '2025-10-01'), (4, '2024-09-01'),
        (5, '2023-09-01')
), figures AS (
    SELECT dimension, coalesce(member, 'unknown') AS member, slot,
        coalesce(sum(amount) FILTER (i.month = c.month), 0) / if(dimension = 'cpm',
            nullif(sum(impressions) FILTER (i.month = c.month), 0) / 1000, 1) AS figure
    FROM inputs i, compared c
    WHERE i.month IN (SELECT month FROM compared) GROUP BY 1, 2, 3
), members AS (
    SELECT dimension, member, list(figure ORDER BY slot) AS f FROM figures GROUP BY ALL
)
SELECT dimension, member, f[1] AS dip, f[2] AS month_before, f[3] AS month_after,
    f[4] AS year_before, f[5] AS two_years_before, f[1] - (f[2] + f[3]) / 2 AS change,
    if(dimension = 'cpm', NULL,
        change / nullif(round(sum(change) OVER (PARTITION BY dimension), 7), 0)) AS change_share,
    dip / nullif(year_before, 0) - 1 AS yoy
FROM members
