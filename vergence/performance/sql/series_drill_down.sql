WITH counted AS (
    SELECT pos, day, 'customer_type' AS series, customer_type AS member
    FROM activity WHERE booking = 1
    UNION ALL SELECT pos, day, attribute, label FROM glasses_traits
), entries AS (
    SELECT level, scope, day, series, member, 1::DECIMAL(18, 6) AS amount
    FROM counted JOIN scopes USING (pos)
    UNION ALL SELECT 'network', 'ALL', report_date, 'spend', platform, coalesce(cost, 0)
    FROM ads WHERE report = 'campaign'
    UNION ALL SELECT 'area', area, report_date, 'spend', platform, coalesce(cost, 0)
    FROM ads WHERE report = 'region' AND area IS NOT NULL
), cells AS (
    SELECT grain, date_trunc(grain, day)::DATE AS period_start, level, scope, series, member,
        sum(amount) AS value
    FROM entries, unnest(['year', 'quarter', 'month', 'week', 'day']) AS g(grain)
    WHERE day >= '2023-01-01' GROUP BY ALL
)
SELECT * REPLACE (value::DOUBLE AS value), cells.value / nullif(
    sum(cells.value) OVER (PARTITION BY grain, period_start, level, scope, series), 0) AS share
FROM cells
