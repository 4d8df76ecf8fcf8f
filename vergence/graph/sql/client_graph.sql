WITH bought AS (
    FROM domestic_lines WHERE pos IS NOT NULL AND year(day) BETWEEN 2023 AND 2026
), links (client_id, kind, target) AS (
    SELECT client_id, 'salon', pos FROM booked
    WHERE pos <> 'PRA' AND year(exam_at) BETWEEN 2020 AND 2026
    UNION ALL SELECT client_id, 'product', product_name FROM bought WHERE product_name <> ''
    UNION ALL SELECT client_id, 'city', city FROM bought JOIN salons ON pos_code = pos
)
SELECT 'client_' || client_id AS src, kind || '_' || target AS dst, kind, count(*) AS weight
FROM links WHERE client_id <> '' GROUP BY ALL
