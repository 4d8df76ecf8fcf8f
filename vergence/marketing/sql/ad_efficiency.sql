WITH sums AS (
    SELECT platform, campaign_id, month, coalesce(sum(cost), 0)::DECIMAL(18, 6) AS cost,
        coalesce(sum(impressions), 0)::BIGINT AS impressions,
        coalesce(sum(clicks), 0)::BIGINT AS clicks, coalesce(sum(conversions), 0) AS conversions
    FROM ads WHERE report = 'campaign' GROUP BY platform, month, ROLLUP (campaign_id)
), prices AS (
    SELECT *, cost / nullif(impressions, 0) * 1000 AS cpm, cost / nullif(clicks, 0) AS cpc,
        clicks / nullif(impressions, 0) AS ctr
    FROM sums
)
SELECT p.*, p.cpm / nullif(b.cpm, 0) - 1 AS cpm_yoy, p.cpc / nullif(b.cpc, 0) - 1 AS cpc_yoy
FROM prices p LEFT JOIN prices b ON b.platform = p.platform
    AND b.campaign_id IS NOT DISTINCT FROM p.campaign_id AND b.month = p.month - INTERVAL 1 YEAR
