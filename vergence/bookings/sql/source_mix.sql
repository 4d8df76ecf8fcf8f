SELECT dimension, if(dimension = 'month', strftime(month, '%Y-%m'), pos) AS member,
    coalesce(source, 'unknown') AS source, count(*) AS bookings,
    count(*) / sum(count(*)) OVER (PARTITION BY dimension, member) AS share
FROM salon_bookings, unnest(['month', 'salon']) AS dimensions (dimension)
WHERE day >= '2023-01-01'
GROUP BY 1, 2, 3
