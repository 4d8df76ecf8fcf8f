WITH homes AS (
    SELECT translate(lower(trim(city, ' ')), 'ąćęłńóśźż', 'acelnoszz') AS town, customer_type
    FROM customer_profiles
)
SELECT town, count(*) AS customers,
    count(if(customer_type = 'STARY', 1, NULL)) AS returning_customers,
    count(*) / sum(count(*)) OVER () AS share
FROM homes
WHERE town <> ''
    AND town NOT IN (SELECT translate(lower(trim(city, ' ')), 'ąćęłńóśźż', 'acelnoszz') FROM salons)
GROUP BY town
