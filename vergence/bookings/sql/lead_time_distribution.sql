WITH leads AS (
    SELECT area, status_post, day - registered_on AS days_ahead,
        count(*) OVER market AS everyone, avg(days_ahead) OVER market AS area_mean_days,
        quantile_cont(days_ahead::DOUBLE, 0.5) OVER market AS area_median_days
    FROM salon_bookings
    WHERE day >= '2023-01-01' AND day >= registered_on
    WINDOW market AS (PARTITION BY area)
)
SELECT area,
    CASE WHEN days_ahead = 0 THEN '0' WHEN days_ahead < 4 THEN '1-3' WHEN days_ahead < 8 THEN '4-7'
        WHEN days_ahead < 15 THEN '8-14' WHEN days_ahead < 31 THEN '15-30' ELSE '31+' END AS bucket,
    count(*) AS bookings, count(*) / any_value(everyone) AS share,
    count(*) FILTER (status_post = 'canceled') / count(*) AS cancel_rate,
    area_mean_days, area_median_days
FROM leads GROUP BY ALL
