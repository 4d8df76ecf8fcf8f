WITH tests (driver, outcome, lag) AS (
    VALUES ('social_impressions', 'entries', 0), ('social_impressions', 'entries', 1),
        ('social_impressions', 'entries', 2), ('social_spend', 'fill', 1),
        ('search_spend', 'fill', 1)
), causes AS (
    SELECT area, driver, outcome, lag, (month + to_months(lag))::DATE AS month,
        coalesce(sum(CASE
            WHEN driver = 'social_impressions' AND platform = 'social' THEN impressions
            WHEN driver = 'social_spend' AND platform = 'social' THEN spend
            WHEN driver = 'search_spend' AND platform = 'search' THEN cost_micros * 0.000001
        END) FILTER (report = 'region'), 0)::DOUBLE AS x
    FROM (FROM areas, history, tests) LEFT JOIN ads USING (area, month) GROUP BY 1, 2, 3, 4, 5
), outcomes AS (
    SELECT area, 'entries' AS outcome, date_trunc('month', visit_date)::DATE AS month,
        sum(entries)::DOUBLE AS y
    FROM footfall JOIN salons ON pos_code = team_name
    WHERE visit_date < '2026-04-01' GROUP BY ALL
    UNION ALL
    SELECT area, 'fill', month,
        (SELECT count(*) FROM salon_bookings b WHERE b.area = o.area AND b.month = o.month)
            / (520 * count(*))
    FROM open_months o GROUP BY area, month
)
SELECT area, driver, outcome, lag, count(y) AS points,
    if(points >= 3, nullif(corr(y, x), 'NaN'), NULL) AS r,
    if(r IS NULL, NULL, regr_slope(y, x)) AS slope
FROM causes LEFT JOIN outcomes USING (area, outcome, month) GROUP BY 1, 2, 3, 4
