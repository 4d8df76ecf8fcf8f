SELECT pos, zip[:2] AS zip_prefix, area, count(DISTINCT client_id) AS clients,
    clients / sum(clients) OVER (PARTITION BY pos) AS share, min(month) AS first_month,
    min(first_month) OVER (PARTITION BY area, zip_prefix) AS area_first_month,
    area_first_month >= '2025-04-01' AS is_new
FROM salon_bookings JOIN customer_profiles ON unique_id = client_id
WHERE client_id <> '' AND zip <> ''
GROUP BY 1, 2, 3
