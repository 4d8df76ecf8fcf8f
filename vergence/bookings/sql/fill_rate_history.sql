WITH days AS (
    SELECT pos, day, 0 AS booked, 20 AS capacity FROM open_days WHERE isodow(day) < 7
    UNION ALL
    SELECT pos, day, 1, 0 FROM salon_bookings WHERE status_post IS DISTINCT FROM 'canceled'
)
SELECT grain, date_trunc(grain, day)::DATE AS period_start, level, scope,
    sum(booked)::BIGINT AS booked, sum(capacity)::BIGINT AS capacity,
    sum(booked) / nullif(sum(capacity), 0) AS fill_rate
FROM days JOIN scopes USING (pos), unnest(['year', 'quarter', 'month', 'week', 'day']) AS g(grain)
WHERE day BETWEEN '2023-01-01' AND '2026-05-10'
GROUP BY ALL
