WITH platforms AS (
    SELECT platform, coalesce(sum(cost) FILTER (report = 'campaign'), 0) AS account,
        coalesce(sum(cost) FILTER (report = 'region' AND area IS NULL), 0) AS unmapped,
        if(platform = 'social', account / nullif(sum(cost) FILTER (report = 'region'), 0), 1)
            AS factor
    FROM ads GROUP BY platform
), mapped AS (
    SELECT platform, area, coalesce(sum(cost), 0) AS reported, reported * factor AS scaled
    FROM ads JOIN platforms USING (platform)
    WHERE report = 'region' AND area IS NOT NULL GROUP BY platform, area, factor
), parts AS (
    FROM mapped
    UNION ALL
    SELECT platform, NULL, unmapped,
        account - (SELECT coalesce(sum(scaled), 0) FROM mapped m WHERE m.platform = p.platform)
    FROM platforms p
)
SELECT platform, area, account::DECIMAL(18, 6) AS account_spend,
    reported::DECIMAL(18, 6) AS raw_spend, factor, scaled AS spend,
    scaled / nullif(account, 0) AS share
FROM parts JOIN platforms USING (platform)
