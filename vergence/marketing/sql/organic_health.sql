WITH dated AS (
    SELECT date_trunc('month', traffic_date)::DATE AS month, * FROM site_traffic
    UNION ALL BY NAME
    SELECT date_trunc('month', search_date)::DATE AS month, * FROM search_queries
), span AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM dated
), counted AS (
    SELECT month,
        coalesce(sum(sessions) FILTER (channel = 'organic'), 0)::BIGINT AS organic_sessions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        sum(clicks) / nullif(sum(impressions), 0) AS ctr,
        sum(if(search_query ILIKE '%acme%', clicks, 0))
            / nullif(sum(clicks) FILTER (search_query IS NOT NULL), 0) AS brand_share
    FROM span LEFT JOIN dated USING (month) GROUP BY month
)
SELECT *, organic_sessions / nullif(lag(organic_sessions, 8) OVER so_far, 0) - 1 AS change_8m,
    1 - organic_sessions / nullif(max(organic_sessions) OVER so_far, 0) AS fall_from_peak
FROM counted WINDOW so_far AS (ORDER BY month)
