WITH ticket_lines AS (
    SELECT area, order_number, coalesce(price, 0) AS paid,
        coalesce(list_position(['FRM', 'LNS', 'COT'], sku[:3]), 4) AS own_step
    FROM salon_lines
    WHERE day >= '2023-01-01' AND order_number <> ''
    QUALIFY bool_or(is_glasses = 1) OVER (PARTITION BY area, order_number)
), components (component, step) AS (
    VALUES ('frame', 1), ('lenses', 2), ('coating', 3), ('other', 4)
)
SELECT area, component, step, count(DISTINCT order_number) AS tickets,
    sum(if(own_step = step, paid, 0)) / tickets AS amount,
    sum(if(own_step <= step, paid, 0)) / tickets AS running_total
FROM ticket_lines, components GROUP BY 1, 2, 3
