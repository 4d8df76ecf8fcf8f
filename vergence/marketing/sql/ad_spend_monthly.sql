-- Amounts are whole thirds of a micro, 30,000 to the cent, until they are rounded.
WITH parts AS (
    SELECT area, month, 0 AS social, 3 * coalesce(cost_micros, 0) AS search
    FROM ads WHERE platform = 'search' AND report = 'region'
    UNION ALL
    SELECT area, (month - to_months(unnest([0, 1, 2])))::DATE,
        (coalesce(spend, 0) * 100)::BIGINT * 10000, 0
    FROM ads WHERE platform = 'social' AND report = 'region_90d'
)
SELECT area, month,
    (round_even(sum(social) / 30000, 0) / 100)::DECIMAL(18, 2) AS social_spend,
    (round_even(sum(search) / 30000, 0) / 100)::DECIMAL(18, 2) AS search_spend,
    (round_even(sum(social + search) / 30000, 0) / 100)::DECIMAL(18, 2) AS total_spend
FROM parts WHERE area IS NOT NULL GROUP BY ALL
