WITH clienteles AS (
    SELECT *, count(*) OVER (PARTITION BY pos) AS clients
    FROM (SELECT DISTINCT pos, area, client_id FROM salon_bookings WHERE client_id <> '')
)
SELECT a.pos AS pos_a, b.pos AS pos_b, count(*) AS shared,
    count(*) / (any_value(a.clients + b.clients) - count(*)) AS jaccard,
    a.area = b.area AS same_area
FROM clienteles a JOIN clienteles b USING (client_id)
WHERE a.pos < b.pos GROUP BY ALL
