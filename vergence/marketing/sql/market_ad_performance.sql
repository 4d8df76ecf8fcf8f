WITH factor AS (
    SELECT coalesce(coalesce(sum(cost) FILTER (report = 'campaign'), 0)
        / nullif(sum(cost) FILTER (report = 'region'), 0), 1) AS factor
    FROM ads WHERE platform = 'social'
), entries AS (
    SELECT area, month, platform, cost * if(platform = 'social', factor, 1) AS cost, impressions,
        clicks, if(isnan(conversions), NULL, conversions) AS conversions
    FROM ads, factor WHERE report = 'region' AND area IS NOT NULL
    UNION ALL BY NAME
    SELECT area, month, 1 AS booking FROM salon_bookings
)
SELECT area, month,
    coalesce(sum(cost) FILTER (platform = 'social'), 0) AS social_spend,
    coalesce(sum(cost) FILTER (platform = 'search'), 0) AS search_spend,
    coalesce(sum(cost), 0) AS spend,
    coalesce(sum(impressions) FILTER (platform = 'social'), 0)::BIGINT AS social_impressions,
    coalesce(sum(impressions) FILTER (platform = 'search'), 0)::BIGINT AS search_impressions,
    coalesce(sum(clicks) FILTER (platform = 'social'), 0)::BIGINT AS social_clicks,
    coalesce(sum(clicks) FILTER (platform = 'search'), 0)::BIGINT AS search_clicks,
    coalesce(sum(conversions) FILTER (platform = 'search'), 0) AS search_conversions,
    count(booking) AS bookings, coalesce(spend / nullif(bookings, 0), 0) AS cpa
FROM entries WHERE month >= '2023-01-01' GROUP BY area, month
