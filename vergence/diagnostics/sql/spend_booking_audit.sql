WITH monthly AS (
    SELECT area, month,
        (SELECT count(*) FROM salon_bookings b WHERE b.area = r.area AND b.month = h.month) AS n,
        (SELECT coalesce(sum(cost), 0) FROM ads a
            WHERE a.area = r.area AND a.month = h.month AND report = 'region') AS spend
    FROM areas r, history h
), changes AS (
    SELECT area, month, (spend - lag(spend) OVER by_month)::DOUBLE AS x,
        n - lag(n) OVER by_month AS y
    FROM monthly WINDOW by_month AS (PARTITION BY area ORDER BY month) QUALIFY y IS NOT NULL
), fits AS (
    SELECT area, nullif(corr(y, x), 'NaN') AS r,
        if(r IS NULL, NULL, regr_slope(y, x)) AS slope, regr_intercept(y, x) AS intercept,
        -- Student's t with 36 degrees of freedom is a sum of 18 terms.
        1 - abs(r) * list_sum([
            exp(lgamma(2 * k + 1) - 2 * lgamma(k + 1)) * pow((1 - r * r) / 4, k) FOR k IN range(18)
        ]) AS p
    FROM changes GROUP BY area
), residuals AS (
    SELECT area, y - intercept - slope * x AS e,
        e - lag(e) OVER (PARTITION BY area ORDER BY month) AS step
    FROM changes JOIN fits USING (area)
)
SELECT area, r, if(p < 1e-6, 1e-6, p) AS p_value,
    coalesce(p_value < 0.05 / count(*) OVER (), false) AS significant, slope,
    (SELECT if(max(abs(e)) > 1e-9, sum(step * step) / sum(e * e), NULL) FROM residuals d
        WHERE d.area = fits.area) AS durbin_watson
FROM fits
