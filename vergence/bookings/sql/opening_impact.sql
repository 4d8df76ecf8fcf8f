WITH nearby AS (
    SELECT n.pos_code, n.area, o.opened_date < n.opened_date AS incumbent,
        o.pos_code = n.pos_code AS own, date_diff('month', n.opened_date, b.day) AS distance,
        least(6, date_diff('month', n.opened_date, DATE '2026-03-01'))::INT AS months_after
    FROM salons n JOIN salons o USING (area) LEFT JOIN salon_bookings b ON b.pos = o.pos_code
    WHERE n.opened_date BETWEEN '2023-01-01' AND '2026-02-28' AND n.relocated_from IS NULL
)
SELECT pos_code, area, months_after,
    count(*) FILTER (incumbent AND distance BETWEEN -6 AND -1) / 6 AS incumbents_before,
    count(*) FILTER (incumbent AND distance BETWEEN 1 AND months_after) / months_after
        AS incumbents_after,
    count(*) FILTER (own AND distance BETWEEN 1 AND months_after) / months_after AS own_after,
    1 - incumbents_after / nullif(incumbents_before, 0) AS cannibalisation,
    own_after + incumbents_after - incumbents_before AS net_gain
FROM nearby GROUP BY 1, 2, 3
