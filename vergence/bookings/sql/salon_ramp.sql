WITH mature AS (
    SELECT pos_code AS pos FROM salons WHERE opened_date < '2023-01-01' AND closed_date IS NULL
), counted AS (
    SELECT pos_code, month, date_diff('month', opened_date, month)::INT AS months_open,
        (SELECT count(*) FROM salon_bookings b WHERE b.pos = o.pos AND b.month = o.month)
            AS bookings,
        (SELECT count(*) FROM salon_bookings b JOIN mature USING (pos) WHERE b.month = o.month)
            / (SELECT nullif(count(*), 0) FROM mature) AS mature_mean
    FROM open_months o JOIN salons ON pos_code = pos
    WHERE opened_date >= '2023-01-01' AND relocated_from IS NULL
)
SELECT *, bookings / nullif(mature_mean, 0) AS ramp FROM counted
