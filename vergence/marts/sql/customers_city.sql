WITH cities AS (
    SELECT city, count(*) AS n,
        count(*) FILTER (customer_type = 'NOWY') AS newcomers,
        count(*) FILTER (customer_type = 'STARY') AS returners,
        avg(if(orders_amount > 0, orders_amount, NULL)) AS spend,
        count(*) FILTER (sex = 'female') AS women, count(*) FILTER (sex = 'male') AS men,
        sum(age) FILTER (age BETWEEN 10 AND 100) AS ages,
        count(*) FILTER (age BETWEEN 10 AND 100) AS aged,
        count(*) FILTER (consent_marketing_email) AS by_email,
        count(*) FILTER (consent_marketing_sms) AS by_sms
    FROM customer_profiles WHERE city <> '' GROUP BY city
)
-- Adding half the divisor before a whole-number division rounds halves up.
SELECT city, n AS total_customers, newcomers AS new_customers, returners AS returning_customers,
    spend AS avg_order_value,
    (2000 * women + women + men) // nullif(2 * (women + men), 0) / 10 AS female_pct,
    (2000 * men + women + men) // nullif(2 * (women + men), 0) / 10 AS male_pct,
    floor((20 * ages + aged) / nullif(2 * aged, 0)) / 10 AS avg_age,
    (2000 * by_email + n) // (2 * n) / 10 AS consent_email_pct,
    (2000 * by_sms + n) // (2 * n) / 10 AS consent_sms_pct
FROM cities
