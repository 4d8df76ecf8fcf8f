WITH reported AS (
    SELECT * REPLACE (if(isnan(conversions), NULL, conversions) AS conversions),
        coalesce(region_code, 'Unknown') AS region
    FROM ads
), advertising(table_name, period, member) AS (
    SELECT 'search_ads_monthly', month, campaign_id::TEXT, * FROM reported
    WHERE platform = 'search' AND report = 'campaign'
    UNION ALL SELECT 'search_ads_geo', month, region, * FROM reported
    WHERE platform = 'search' AND report = 'region'
    UNION ALL SELECT 'social_regional', report_date, region, * FROM reported
    WHERE platform = 'social' AND report = 'region_90d'
    UNION ALL SELECT 'social_demographics', report_date,
        coalesce(age_band, 'Unknown') || '/' || coalesce(sex, 'unknown'), * FROM reported
    WHERE platform = 'social' AND report = 'audience_90d'
)
SELECT table_name, period, member, coalesce(sum(cost), 0)::DECIMAL(18, 6) AS cost,
    coalesce(sum(impressions), 0)::BIGINT AS impressions,
    coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0) AS conversions
FROM advertising GROUP BY ALL
UNION ALL BY NAME
SELECT 'search_daily' AS table_name, search_date AS period,
    sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
FROM search_queries GROUP BY ALL
UNION ALL BY NAME (
    SELECT 'search_top_queries' AS table_name, search_query AS member,
        sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks
    FROM search_queries WHERE search_query <> '' GROUP BY ALL ORDER BY clicks DESC, member LIMIT 500
)
UNION ALL BY NAME
SELECT 'organic_monthly' AS table_name, date_trunc('month', traffic_date)::DATE AS period,
    sum(sessions)::BIGINT AS sessions
FROM site_traffic WHERE channel = 'organic' GROUP BY ALL
