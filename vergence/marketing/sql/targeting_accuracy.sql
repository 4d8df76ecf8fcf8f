WITH paid AS (
    SELECT coalesce(age_band, 'Unknown') AS age_band, coalesce(sex, 'unknown') AS sex,
        sum(spend) AS amount
    FROM ad_reports WHERE platform = 'social' AND report = 'audience_90d' GROUP BY 1, 2
), bought AS (
    SELECT CASE WHEN age >= 65 THEN '65+' WHEN age >= 55 THEN '55-64' WHEN age >= 45 THEN '45-54'
            WHEN age >= 35 THEN '35-44' WHEN age >= 25 THEN '25-34' ELSE '18-24' END AS age_band,
        sex, count(DISTINCT client_id) AS people
    FROM domestic_lines JOIN adults USING (client_id)
    WHERE is_glasses = 1 AND day >= '2023-01-01' GROUP BY ALL
)
SELECT age_band, sex, coalesce(amount, 0)::DECIMAL(18, 2) AS spend, coalesce(people, 0) AS buyers,
    spend / nullif(sum(spend) OVER (), 0) AS spend_share,
    buyers / nullif(sum(buyers) OVER (), 0) AS buyer_share, spend_share - buyer_share AS gap
FROM paid FULL JOIN bought USING (age_band, sex)
